"""Expressions for building and parsing alerts of the form ``<message> @ yyyy-MM-dd HH:mm:ss``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    right,
    sha2,
    to_json,
)

from clipwatch.functions.columns import ColumnOrName, as_column
from clipwatch.functions.times import format_time

_SEPARATOR = " @ "
_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_SUFFIX_LENGTH = len(_SEPARATOR) + _TIME_LENGTH
_SUFFIX_PATTERN = _SEPARATOR + r"((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d)"


def alert_id(*key_cols: ColumnOrName) -> Column:
    """Hash an alert's key columns into a deterministic ID that is stable across runs."""
    return sha2(
        to_json(array(*(as_column(col).cast("string") for col in key_cols))), 256
    )


def format_alert_text(message: ColumnOrName, hit_time: ColumnOrName) -> Column:
    return concat(message, lit(_SEPARATOR), format_time(hit_time))


def parse_alert_time(body: ColumnOrName) -> Column:
    """Parse the trailing timestamp of an alert, returning null if it is missing or invalid."""
    return regexp_extract(
        right(body, lit(_SUFFIX_LENGTH)), _SUFFIX_PATTERN, 1
    ).try_cast("timestamp_ntz")


def parse_alert_message(body: ColumnOrName) -> Column:
    """Return the message of a well-formed alert, without the timestamp suffix."""
    return left(body, length(body) - _SUFFIX_LENGTH)


def format_publish_text(body: ColumnOrName) -> Column:
    """Drop the last three characters, which in a well-formed alert are the seconds."""
    return left(body, length(body) - len(":ss"))
