"""Streaming views of the result store: scoring latency per recording and top hits per mission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.times import format_month, seconds_between
from clipwatch.operators.catalog import (
    RECORDING_KEY,
    parse_recording_names,
    parse_result_names,
)
from clipwatch.operators.hits import parse_hit_lines
from clipwatch.operators.missions import Missions
from clipwatch.operators.ordering import top_rows
from clipwatch.sources.tables import SnapshotTable, AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun

TOP_HITS = 20

_LATENCY_SCHEMA = """station STRING, recorded_at TIMESTAMP_NTZ, uploaded_at TIMESTAMP_NTZ, n_results BIGINT,
    first_scored_at TIMESTAMP_NTZ, latency_s DOUBLE"""
_RANKING_SCHEMA = """mission STRING, rank INT, file_path STRING, line_no INT, station STRING,
    recorded_at TIMESTAMP_NTZ, score DOUBLE"""


class ScoringLatency:
    """Tracks each recording's latency from upload to first result in ``table``.

    Uses a union and aggregation instead of a stream-stream join. The state is one small row per recording,
    and either side can arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, run: StreamingRun):
        self._run = run
        self.table = AppendOnlyTable(
            spark,
            f"{run.out}/scoring_latency",
            _LATENCY_SCHEMA,
            RECORDING_KEY,
            month=format_month("recorded_at"),
        )

    def start(
        self, notifications: DataFrame, result_files: DataFrame
    ) -> StreamingQuery:
        uploads = parse_recording_names(notifications).selectExpr(
            *RECORDING_KEY, "modified_at AS uploaded_at"
        )
        results = parse_result_names(result_files).dropDuplicates(["file_path"])
        events = uploads.unionByName(
            results.selectExpr(*RECORDING_KEY, "modified_at AS scored_at"),
            allowMissingColumns=True,
        )
        recordings = events.groupBy(*RECORDING_KEY).agg(
            *to_aliased_columns(
                uploaded_at="min(uploaded_at)",
                n_results="count(scored_at)",
                first_scored_at="min(scored_at)",
            )
        )
        latency = seconds_between("uploaded_at", "first_scored_at").cast("double")
        updates = recordings.filter("uploaded_at IS NOT NULL").withColumn(
            "latency_s", latency
        )
        return self._run.start(
            "scoring_latency", updates, self.table.write, stateful=True
        )


class TopHits:
    """Maintains each mission's highest-scoring hits across all result files in ``table``."""

    def __init__(self, missions: Missions, run: StreamingRun, count: int = TOP_HITS):
        self._missions = missions
        self._run = run
        self._count = count
        self.table = SnapshotTable(
            missions.rows.sparkSession,
            f"{run.out}/top_hits",
            _RANKING_SCHEMA,
            ["mission", "rank"],
        )

    def start(self, result_files: DataFrame) -> StreamingQuery:
        return self._run.start("top_hits", result_files, self._rank)

    def _rank(self, result_files: DataFrame, batch_id: int) -> None:
        previous_top_hits = self.table.read(batch_id - 1).drop("rank")
        hits = parse_hit_lines(
            self._missions.owning(parse_result_names(result_files))
        ).filter("valid")
        batch_top_hits = self._best(hits.select(*previous_top_hits.columns)).drop(
            "rank"
        )
        self.table.write(
            self._best(batch_top_hits.union(previous_top_hits).distinct()), batch_id
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        return top_rows(
            hits, ["mission"], "score DESC, file_path, line_no", self._count
        )
