"""Expressions for file names, which encode a recording's station and start time: ``<station>_yyyy-MM-dd_HH-mm-ss``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    regexp_replace,
    replace,
    substring,
    substring_index,
    translate,
)

from clipwatch.functions.columns import ColumnOrName, as_column
from clipwatch.functions.times import format_time

# Captures station, year, month, day, hour, minute and second. Zero padding is optional. Extra numeric
# fields, suffixes and extensions are ignored. Year 0 and second 60 are rejected.
_FILE_NAME_PATTERN = (
    "^([^_.]*)"
    "_0*([1-9][0-9]{0,3})-0*([0-9]{1,2})-0*([0-9]{1,2})(?:-[0-9]+)*"
    "_0*([0-9]{1,2})-0*([0-9]{1,2})-0*([0-5]?[0-9])(?:-[0-9]+)*"
    r"(?:[_.](?s:.*))?\z"
)


def base_name(path: ColumnOrName) -> Column:
    return substring_index(path, "/", -1)


def is_recording(path: ColumnOrName) -> Column:
    return as_column(path).contains("wav")


def is_result_file(path: ColumnOrName) -> Column:
    return base_name(path).contains("csv")


def parse_station(path: ColumnOrName) -> Column:
    """Return the base name up to its first underscore."""
    return substring_index(base_name(path), "_", 1)


def parse_start_time(path: ColumnOrName) -> Column:
    """Parse the start time from a file name, returning null if it is missing or invalid."""
    # The second regex alternative is a catch-all that produces an invalid timestamp, which casts to null.
    time_str = regexp_replace(
        base_name(path), f"{_FILE_NAME_PATTERN}|^(?s:.*)", "000$2-$3-$4 $5:$6:$7"
    )
    return substring(time_str, instr(time_str, "-") - 4, lit(19)).try_cast(
        "timestamp_ntz"
    )


def build_file_name(
    station: ColumnOrName, timestamp: ColumnOrName, extension: str
) -> Column:
    """Build ``<station>_yyyy-MM-dd_HH-mm-ss<extension>``."""
    return concat(
        station, lit("_"), translate(format_time(timestamp), " :", "_-"), lit(extension)
    )


def build_recording_path(station: ColumnOrName, timestamp: ColumnOrName) -> Column:
    """Build the path of a recording within its station's folder."""
    return concat(station, lit("/"), build_file_name(station, timestamp, ".wav"))


def result_path(path: ColumnOrName, result_prefix: ColumnOrName) -> Column:
    """Build the path of a recording's result CSV under a mission's result prefix."""
    return concat(
        result_prefix, lit("/"), replace(base_name(path), lit(".wav"), lit(".csv"))
    )
