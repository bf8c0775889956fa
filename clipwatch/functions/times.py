"""Arithmetic on lags and TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor, substring_index, timestamp_add

from clipwatch.functions.columns import ColumnOrName, as_column

HOUR_S = 3600
DAY_S = 86400
FRAMES_PER_SECOND = 100

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return floor(seconds_between(expr(_EPOCH), timestamp)).cast("bigint")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return (seconds_between(expr(_EPOCH), timestamp) * 1_000_000).cast("bigint")


def from_epoch(count: ColumnOrName, unit: str = "SECOND") -> Column:
    """Return the timestamp ``count`` units after the Unix epoch."""
    return timestamp_add(unit, count, expr(_EPOCH))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``.

    Avoids ``date_format``, which shifts timestamps that fall in a DST gap of the session time zone.
    """
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(as_column(timestamp).cast("string"), "-", 2)


def second_in_minute(lag: ColumnOrName, minute: ColumnOrName, hop_ms: int) -> Column:
    """Return a lag's offset within its minute, in seconds. Negative for lags just before the recording starts."""
    return (as_column(lag) * hop_ms - as_column(minute) * 60_000) / 1000


def air_time(
    recorded_at: ColumnOrName, minute: ColumnOrName, second: ColumnOrName
) -> Column:
    """Return when a hit aired, to the nearest second. Ties round away from zero."""
    return timestamp_add(
        "SECOND", as_column(minute) * 60 + F.round(second).cast("bigint"), recorded_at
    )


def local_time(timestamp: ColumnOrName, hour_offset: ColumnOrName) -> Column:
    return timestamp_add("HOUR", hour_offset, timestamp)
