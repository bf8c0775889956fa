"""Write result files, resolving path collisions with a first-writer-wins policy.

A result path includes only the base name of a recording, and missions may share a result prefix. Multiple
mission-file pairs can therefore map to the same path, within one batch or years apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.names import parse_start_time
from clipwatch.functions.times import format_month
from clipwatch.operators.catalog import MISSION_FILE_KEY
from clipwatch.operators.hits import format_hit_files
from clipwatch.session import checkpoint_with_metrics, spread
from clipwatch.sources.folders import store_files
from clipwatch.sources.tables import AppendOnlyTable

_CLAIM_KEYS = [*MISSION_FILE_KEY, "result_path"]
_CLAIMS_SCHEMA = "mission STRING, file_path STRING, result_path STRING, turn INT"
_COLLISIONS_SCHEMA = (
    "mission STRING, file_path STRING, result_path STRING, has_file BOOLEAN"
)
# Paths that differ only in redundant slashes refer to the same file.
_NORMALISED_PATH_SQL = "array_join(array_remove(split(result_path, '/'), ''), '/')"


class ResultFileWriter:
    """Writes hits as CSV files under ``folder``, ensuring that no mission-file pair overwrites another's file.

    A pair's claim on its path is persisted before the file is written. The claim with the lowest ``turn`` owns the
    file; claims in the same batch share a turn, with ties broken by ascending mission and file path. ``collisions``
    lists every pair that shares a path with another, with ``has_file`` marking the owner.
    """

    def __init__(self, spark: SparkSession, out: str):
        recorded_at = parse_start_time("file_path")
        self.folder = f"{out}/results"
        self.claims = AppendOnlyTable(
            spark, f"{out}/result_claims", _CLAIMS_SCHEMA, day=recorded_at.cast("date")
        )
        self.collisions = AppendOnlyTable(
            spark,
            f"{out}/result_collisions",
            _COLLISIONS_SCHEMA,
            MISSION_FILE_KEY,
            month=format_month(recorded_at),
        )

    def write(self, hits_df: DataFrame) -> None:
        """Claim the result path of each pair in ``hits_df``, and write or overwrite the files those pairs own."""
        target_path = expr(_NORMALISED_PATH_SQL)
        files_df = format_hit_files(hits_df, _CLAIM_KEYS)
        existing_claims_df = self.claims.read_near(hits_df)
        combined_df = spread(
            files_df.unionByName(
                existing_claims_df, allowMissingColumns=True
            ).withColumn("target", target_path),
            "target",
        )
        window_sql = "PARTITION BY target"
        claims_df = combined_df.groupBy("target", *_CLAIM_KEYS).agg(
            *to_aliased_columns(file_bytes="max(file_bytes)", held="min(turn)")
        )
        ranked_df = claims_df.select(
            "*",
            *to_aliased_columns(
                turn=f"coalesce(held, max(held) OVER ({window_sql}) + 1, 0)",
                has_file=f"row_number() OVER ({window_sql} ORDER BY held NULLS LAST, mission, file_path) = 1",
                is_shared=f"count(*) OVER ({window_sql}) > 1",
                is_touched=f"count(file_bytes) OVER ({window_sql}) > 0",
            ),
        )
        resolved_df, counts = checkpoint_with_metrics(
            ranked_df.filter("is_touched"),
            n_new="count_if(held IS NULL)",
            n_shared="count_if(is_shared)",
        )
        if counts["n_new"]:
            self.claims.write(resolved_df.filter("held IS NULL"))
        if counts["n_shared"]:
            self.collisions.write(resolved_df.filter("is_shared"))
        store_files(
            resolved_df.filter("has_file AND file_bytes IS NOT NULL"),
            self.folder,
            "target",
        )
