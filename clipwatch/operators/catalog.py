"""Recording catalog derived from file names: available recordings, mission routing and processing status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, when

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.names import (
    is_recording,
    is_result_file,
    parse_station,
    parse_start_time,
    result_path,
)
from clipwatch.operators.joins import Lookup, salted_join
from clipwatch.operators.missions import Missions
from clipwatch.operators.ordering import first_row

MISSION_FILE_KEY = ["mission", "file_path"]
RECORDING_KEY = ["station", "recorded_at"]
MISSION_RECORDING_KEY = ["mission", *RECORDING_KEY]
LATEST_NOTIFICATION_ORDER = "modified_at DESC, size_bytes DESC NULLS LAST"
INVALID_NAME_REASON = "the name holds no valid date and time"


def with_name(files_df: DataFrame) -> DataFrame:
    """Add ``station`` and ``recorded_at``, parsed from ``file_path``; both are null if the name is invalid."""
    # The generator blocks predicate pushdown, which would make every filter parse the name again.
    parsed_df = files_df.withColumn("_time", parse_start_time("file_path")).selectExpr(
        "*", "explode(array(_time)) AS recorded_at"
    )
    station = when(isnotnull("recorded_at"), parse_station("file_path"))
    return parsed_df.select(*files_df.columns, station.alias("station"), "recorded_at")


def parse_recording_names(files_df: DataFrame) -> DataFrame:
    """Return the audio files with valid names, adding their station and start time."""
    return with_name(files_df.filter(is_recording("file_path"))).filter(
        "recorded_at IS NOT NULL"
    )


def parse_result_names(files_df: DataFrame) -> DataFrame:
    """Return the result files with valid names, adding their recording's station and start time."""
    return with_name(files_df.filter(is_result_file("file_path"))).filter(
        "recorded_at IS NOT NULL"
    )


def catalog(notifications_df: DataFrame) -> DataFrame:
    """Deduplicate upload notifications to the latest one per audio file, and parse the file names."""
    return with_name(
        first_row(
            notifications_df.filter(is_recording("file_path")),
            ["file_path"],
            LATEST_NOTIFICATION_ORDER,
        )
    )


def route_recordings(
    recordings_df: DataFrame, missions: Missions, *columns: str
) -> DataFrame:
    """Join each recording to the missions that watch it, and add each pair's ``result_path``."""
    routed_df = missions.watching(recordings_df, *columns, "result_prefix")
    return routed_df.withColumn(
        "result_path", result_path("file_path", "result_prefix")
    ).drop("result_prefix")


def processed(result_files_df: DataFrame, missions: Missions) -> DataFrame:
    """Return each mission's processed recordings, with the result file count and the latest result file."""
    mission_results_df = missions.owning(
        parse_result_names(result_files_df.select("file_path", "modified_at"))
    )
    latest_sql = "max(struct(modified_at, file_path))"
    return mission_results_df.groupBy(*MISSION_RECORDING_KEY).agg(
        *to_aliased_columns(
            n_files="count(*)",
            result_path=f"{latest_sql}.file_path",
            scored_at=f"{latest_sql}.modified_at",
        )
    )


def find_stale_results(
    processed_df: DataFrame, missions: Missions, signature_files_df: DataFrame
) -> DataFrame:
    """Return the ``processed`` rows scored before ``signature_at``, when their mission's clip was last modified."""
    signatures_df = missions.naming(signature_files_df).selectExpr(
        "mission", "modified_at AS signature_at"
    )
    return (
        Lookup.of(signatures_df)
        .join(processed_df, ["mission"])
        .filter("scored_at < signature_at")
    )


def flag_recordings(
    files_df: DataFrame, recordings_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if a file matches one of the distinct ``recordings_df`` rows on all their columns."""
    join_keys = recordings_df.columns

    def flag_matches(keys_df: DataFrame) -> DataFrame:
        return keys_df.join(recordings_df, join_keys, "left_semi").withColumn(
            flag_column, lit(True)
        )

    return salted_join(files_df, join_keys, flag_matches, "left").fillna(
        {flag_column: False}
    )


def find_pending_recordings(routed_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the validly named mission-recording pairs missing from ``processed_df``, which holds distinct pairs.

    ``same_time_result`` flags the pairs that would be missed if results were matched by time without the station.
    """
    result_times_df = processed_df.selectExpr(
        "mission", "recorded_at", "true AS same_time_result"
    ).distinct()

    def find_pending_keys(keys_df: DataFrame) -> DataFrame:
        return keys_df.join(processed_df, MISSION_RECORDING_KEY, "left_anti").join(
            result_times_df, ["mission", "recorded_at"], "left"
        )

    valid_df = routed_df.filter("recorded_at IS NOT NULL")
    return salted_join(valid_df, MISSION_RECORDING_KEY, find_pending_keys).fillna(
        {"same_time_result": False}
    )
