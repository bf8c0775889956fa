"""Live feed monitoring: sessions of contiguous chunks per station, and their arrival latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.times import HOUR_S, epoch_micros, from_epoch, seconds_between
from clipwatch.operators.runs import merge_runs_across_buckets, merge_spans
from clipwatch.sources.tables import AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun, deduplicate_stream

LATE_AFTER_S = 5

_MAX_GAP_US = 1_000_000
_BUCKET_US = HOUR_S * 1_000_000
_RUNS_SCHEMA = "station STRING, bucket BIGINT, first BIGINT, last BIGINT, n_chunks BIGINT, n_late BIGINT, max_delay_s DOUBLE"
_SESSION_AGGREGATES = {
    "n_chunks": "sum(n_chunks)",
    "n_late": "sum(n_late)",
    "max_delay_s": "max(max_delay_s)",
}


class FeedSessionTracker:
    """Tracks sessions in which each chunk starts at most one second after the previous one.

    Runs are stored per station and hour, and a micro-batch rewrites only the hours that it touches.
    Spark's ``session_window`` would send all of a station's rows to one task and require a watermark.
    """

    def __init__(self, spark: SparkSession, run: StreamingRun):
        self._run = run
        day = expr(floor_div("bucket", 24))
        self._hourly_runs = AppendOnlyTable(
            spark, f"{run.out}/feed_runs", _RUNS_SCHEMA, ["station", "bucket"], day=day
        )

    def start(self, feed_df: DataFrame) -> StreamingQuery:
        chunks_df = deduplicate_stream(
            feed_df, ["chunk_id", "station", "chunk_ts", "received_at"]
        )
        return self._run.start("feed_sessions", chunks_df, self._extend, stateful=True)

    def _extend(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = seconds_between("chunk_ts", "received_at").cast("double")
        delays_df = batch_df.select(
            "station", epoch_micros("chunk_ts").alias("at"), delay.alias("delay")
        )
        # Chunks in the same second always share a session, so pre-aggregate to at most 3600 rows per hour to sort.
        per_second_groups = delays_df.groupBy(
            "station",
            *to_aliased_columns(
                bucket=floor_div("at", _BUCKET_US), second=floor_div("at", _MAX_GAP_US)
            ),
        )
        incoming_df = per_second_groups.agg(
            *to_aliased_columns(
                first="min(at)",
                last="max(at)",
                n_chunks="count(*)",
                n_late=f"count_if(delay > {LATE_AFTER_S})",
                max_delay_s="max(delay)",
            )
        ).drop("second")
        spans_df = incoming_df.unionByName(
            self._hourly_runs.read_matching(incoming_df, before=batch_id)
        )
        self._hourly_runs.write(
            merge_spans(
                spans_df, self._hourly_runs.keys, _MAX_GAP_US, **_SESSION_AGGREGATES
            ),
            batch_id,
        )

    def sessions(self) -> DataFrame:
        sessions_df = merge_runs_across_buckets(
            self._hourly_runs.read(),
            ["station"],
            _MAX_GAP_US,
            _BUCKET_US,
            **_SESSION_AGGREGATES,
        )
        timestamp_cols = [
            from_epoch(bound, "MICROSECOND").alias(f"{bound}_ts")
            for bound in ("first", "last")
        ]
        return sessions_df.select("station", *timestamp_cols, *_SESSION_AGGREGATES)
