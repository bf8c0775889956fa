"""Streaming recorder that splits live feeds into overlapping WAV recordings."""

from __future__ import annotations

import time
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.functions.times import HOUR_S, epoch_micros, epoch_seconds, format_month
from clipwatch.operators.catalog import RECORDING_KEY
from clipwatch.operators.chunks import (
    assemble_segments,
    assign_segments,
    convert_chunks,
)
from clipwatch.operators.joins import Lookup, estimate_size_sql
from clipwatch.operators.rows import drop_failed_rows
from clipwatch.session import checkpoint_with_metrics, scratch
from clipwatch.sources.folders import FileWriter
from clipwatch.sources.tables import SnapshotTable, AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun

IDLE_TIMEOUT_SETTING = "spark.clipwatch.quietSeconds"
_DEFAULT_IDLE_TIMEOUT_S = 120

# `epoch_s` is a numeric copy of `chunk_ts` that enables file skipping within an hourly partition.
_CHUNKS_SCHEMA = "station STRING, chunk_ts TIMESTAMP_NTZ, epoch_s BIGINT, chunk_id BIGINT, sample_rate INT, pcm BINARY"
_QUARANTINE_SCHEMA = (
    "station STRING, chunk_ts TIMESTAMP_NTZ, chunk_id BIGINT, error STRING"
)
_SEGMENTS_SCHEMA = """file_path STRING, station STRING, recorded_at TIMESTAMP_NTZ, sample_rate INT, n_chunks BIGINT,
    n_samples BIGINT, resampled BOOLEAN, pcm_sha256 STRING, location STRING, chunk_offsets ARRAY<BIGINT>,
    chunk_times ARRAY<BIGINT>"""
# `heard_until` is the station's max event time in seconds; `touched_at` is when the segment last received a chunk.
_OPEN_SEGMENTS_SCHEMA = "station STRING, recorded_at TIMESTAMP_NTZ, segment_s INT, touched_at DOUBLE, heard_until BIGINT"


class Recorder:
    """Writes one WAV file per station and segment under ``recordings``, with a manifest in ``segments``.

    Converted chunks are stored once, partitioned by hour and station, and ``open_segments`` tracks the segments in
    progress. Event time is tracked per station as the end of its latest chunk. A segment is written once event time
    reaches its end, so an in-order feed writes each file once. A late chunk reopens its segment, no matter how long
    ago it was written.

    Segments are also flushed after an idle timeout, such as when a feed drops, and when a run without ``follow`` has
    caught up, unless ``keep_open`` is set to leave them open for the next run.
    """

    def __init__(
        self, recorders: DataFrame, run: StreamingRun, keep_open: bool = False
    ):
        self._spark = spark = recorders.sparkSession
        self._run = run
        self._recorders = Lookup.of(recorders)
        self._flushes = not (run.follow or keep_open)
        self._quiet_s = float(
            spark.conf.get(IDLE_TIMEOUT_SETTING, str(_DEFAULT_IDLE_TIMEOUT_S))
        )
        hour = expr(floor_div("epoch_s", HOUR_S))
        self.chunks = AppendOnlyTable(
            spark, f"{run.out}/chunks", _CHUNKS_SCHEMA, hour=hour, feed=crc32("station")
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{run.out}/quarantined_chunks", _QUARANTINE_SCHEMA, ["chunk_id"]
        )
        self.segments = AppendOnlyTable(
            spark,
            f"{run.out}/segments",
            _SEGMENTS_SCHEMA,
            RECORDING_KEY,
            month=format_month("recorded_at"),
        )
        self.open_segments = SnapshotTable(
            spark, f"{run.out}/open_segments", _OPEN_SEGMENTS_SCHEMA, RECORDING_KEY
        )
        self._query: StreamingQuery | None = None
        # Earliest `touched_at` of any open segment, or None if none is open. A previous run may have left some open.
        self._earliest_touch: float | None = time.time()
        self._writing = Lock()

    def start(self, feed: DataFrame) -> StreamingQuery:
        """Start recording. Callers should call ``close_idle`` periodically while awaiting the query."""
        self._query = self._run.start("recorder", feed, self._record)
        return self._query

    def close_idle(self) -> None:
        """Flush due segments outside a micro-batch, since Spark triggers no batches without new data."""
        is_terminated = not self._query.isActive
        with self._writing, scratch(self._spark):
            touched_at = self._earliest_touch
            if touched_at is not None and (
                is_terminated or touched_at + self._quiet_s <= time.time()
            ):
                self._advance(
                    self.open_segments.read(), close_all=is_terminated and self._flushes
                )

    def _record(self, chunks: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Replays may store duplicate chunks, which is safe as segments deduplicate by timestamp."""
        with self._writing:
            converted, metrics = checkpoint_with_metrics(
                convert_chunks(chunks), n_unusable="count(error)"
            )
            if metrics["n_unusable"]:
                self.quarantine.write(converted.filter("error IS NOT NULL"))
            valid_chunks = drop_failed_rows(converted).withColumn(
                "epoch_s", epoch_seconds("chunk_ts")
            )
            self._advance(
                self._opened_by(valid_chunks), valid_chunks.select(*self.chunks.columns)
            )

    def _opened_by(self, chunks: DataFrame) -> DataFrame:
        """Merge the new chunks' segments with the open segments and advance each station's event time."""
        existing_segments = self.open_segments.read()
        updated_segments = assign_segments(chunks, self._recorders).select(
            *RECORDING_KEY, "segment_s", lit(time.time())
        )
        grouped = (
            existing_segments.drop("heard_until")
            .union(updated_segments)
            .groupBy(*RECORDING_KEY)
        )
        chunk_end_us = epoch_micros("chunk_ts") + expr(
            "n_samples * 1000000 div sample_rate"
        )
        event_times = existing_segments.select("station", "heard_until").union(
            chunks.select("station", floor(chunk_end_us / 1e6))
        )
        max_event_times = event_times.groupBy("station").agg(
            *to_aliased_columns(heard_until="max(heard_until)")
        )
        return grouped.agg(
            *to_aliased_columns(
                segment_s="max(segment_s)", touched_at="max(touched_at)"
            )
        ).join(max_event_times, "station")

    def _advance(
        self,
        segments: DataFrame,
        new_chunks: DataFrame | None = None,
        close_all: bool = False,
    ) -> None:
        """Write the open ``segments`` that are due. ``open_segments`` is updated last, so an interruption loses none."""
        start = epoch_seconds("recorded_at")
        is_idle = col("touched_at") <= time.time() - self._quiet_s
        end = start + col("segment_s") - 1
        is_due = (col("heard_until") > end) | is_idle | close_all
        flagged_segments, metrics = checkpoint_with_metrics(
            segments.withColumns({"start": start, "end": end, "due": is_due}),
            n_bytes=estimate_size_sql(RECORDING_KEY),
            start="min(if(due, start, NULL))",
            end="max(if(due, end, NULL))",
            earliest_touch="min(if(due, NULL, touched_at))",
        )
        due_segments = flagged_segments.filter("due")
        any_due = metrics["start"] is not None
        stored_chunks = (
            self._stored_chunks(due_segments, metrics["start"], metrics["end"])
            if any_due
            else None
        )
        if new_chunks is not None:
            self.chunks.write(new_chunks)
        if any_due:
            assigned_chunks = assign_segments(
                (
                    stored_chunks
                    if new_chunks is None
                    else stored_chunks.union(new_chunks)
                ),
                self._recorders,
            )
            due_chunks = Lookup(
                due_segments.select(*RECORDING_KEY), metrics["n_bytes"]
            ).join(assigned_chunks, RECORDING_KEY, hot_keys=False)
            self.segments.write(
                assemble_segments(
                    due_chunks, FileWriter(self._spark, f"{self._run.out}/recordings")
                )
            )
        if any_due or new_chunks is not None:
            self.open_segments.add(flagged_segments.filter("NOT due"))
        self._earliest_touch = metrics["earliest_touch"]

    def _stored_chunks(
        self, segments: DataFrame, start_s: int, end_s: int
    ) -> DataFrame:
        """Read stored chunks from only the hour and station partitions that ``segments`` cover."""
        hours = segments.selectExpr(
            "station",
            f"explode(array_append(sequence(start, end, {HOUR_S}), end)) AS epoch_s",
        )
        return self.chunks.read_near(hours).filter(
            col("epoch_s").between(start_s, end_s)
        )
