"""Track each mission's completed days so that incremental passes can skip them.

A *day* is keyed by mission, station and date. Its *digest* is a hash of its recording and result file names.
The digest is stored once every recording of the day has a result, and the day stays complete as long as the file
listing produces the same digest. A late-arriving file or a deleted result invalidates only its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import format_month
from clipwatch.operators.joins import Lookup
from clipwatch.sources.tables import AppendOnlyTable

DAY_KEYS = ["mission", "station", "day"]

_DIGESTS_SCHEMA = (
    "mission STRING, station STRING, day DATE, n_recordings BIGINT, digest BIGINT"
)


def with_day(recordings: DataFrame) -> DataFrame:
    return recordings.withColumn("day", col("recorded_at").cast("date"))


def filter_by_days(df: DataFrame, days: Lookup) -> DataFrame:
    """Keep rows whose mission, station and ``recorded_at`` date match one of ``days``, or whose timestamp is null."""
    flagged = days.select(*DAY_KEYS, *to_aliased_columns(is_wanted="true")).join(
        with_day(df), DAY_KEYS, "left"
    )
    return flagged.filter("is_wanted OR day IS NULL").select(*df.columns)


class CompletedDays:
    """Stores the digests of fully processed days in an append-only ``table``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendOnlyTable(
            spark, path, _DIGESTS_SCHEMA, month=format_month("day")
        )

    def find_open(self, recordings: DataFrame, results: DataFrame) -> Lookup:
        """Return the days that have recordings and are not marked complete, each with its current digest.

        Each row of both inputs pairs a mission and its ``result_prefix`` with a file. The inputs are partially
        aggregated into digests before any shuffle.
        """
        files = recordings.withColumn("is_recording", lit(True)).unionByName(
            results, allowMissingColumns=True
        )
        digest = "xxhash64(bit_xor(xxhash64(file_path, result_prefix, is_recording)), count(*))"
        days = (
            with_day(files)
            .groupBy(*DAY_KEYS)
            .agg(*to_aliased_columns(n_recordings="count(is_recording)", digest=digest))
        )
        days_with_recordings = days.filter("day IS NOT NULL AND n_recordings > 0")
        return Lookup.of(
            days_with_recordings.join(
                self.table.read(), [*DAY_KEYS, "digest"], "left_anti"
            )
        )

    def settle(self, days: Lookup, rejects: DataFrame) -> None:
        """Mark the processed ``days`` complete by storing their digests, skipping days with ``rejects`` to retry."""
        if days.n_bytes:
            self.table.write_any(
                days.rows.join(
                    with_day(rejects).select(*DAY_KEYS).distinct(),
                    DAY_KEYS,
                    "left_anti",
                )
            )
