"""Streaming monitors that run a mission pass on each micro-batch of recordings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from clipwatch.operators.catalog import MISSION_FILE_KEY, parse_recording_names
from clipwatch.operators.hits import select_alerts
from clipwatch.operators.passes import (
    OUTBOX_SCHEMA,
    MissionStores,
    Scorer,
    exclude_finished_pairs,
)
from clipwatch.session import pin
from clipwatch.sources.tables import AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun

_BATCHES_PER_CLEANUP = 120


class Monitor:
    """Scores incoming recordings and writes the results to ``stores``.

    Mission-recording pairs in ``finished_table`` are skipped. The monitor's own progress is tracked by the
    streaming checkpoint, so a second file with the same station and timestamp is still scored.

    Spark's file source ignores empty files. They are fetched with ``list_empty`` on the first batch of a run and
    then about once an hour, so that they are also rejected with a reason.
    """

    def __init__(
        self,
        scorer: Scorer,
        run: StreamingRun,
        finished_table: AppendOnlyTable,
        list_empty: Callable[[], DataFrame] | None = None,
    ):
        self._scorer = scorer
        self._run = run
        self._done = finished_table
        self._list_empty = list_empty
        self._next_sweep = 0
        self.stores = MissionStores(finished_table.spark, run.out)

    def start(self, listing: DataFrame) -> StreamingQuery:
        """Start the query on a ``stream_listing`` of audio files."""
        return self._run.start("monitor", listing, self._score)

    def _score(self, listing: DataFrame, batch_id: int) -> None:
        if self._list_empty and batch_id >= self._next_sweep:
            listing = listing.union(self._list_empty().select(*listing.columns))
            self._next_sweep = batch_id + _BATCHES_PER_CLEANUP
        finished_pairs = self._done.read_near(parse_recording_names(listing))
        result = self._scorer.score(
            exclude_finished_pairs(self._scorer.offer(listing), finished_pairs)
        )
        self.stores.commit(result, result.pairs())


class SegmentMonitor:
    """Scores recorder segments, rescoring on late chunks, and deduplicates alerts per play and recording.

    A late chunk shifts the lags of subsequent plays, so alerts are identified by ``places``: the event times, in
    microseconds, of the clip's start, middle and end. An alert is a duplicate if any of the three is within half a
    clip of the corresponding time in an earlier alert. This also covers plays that partly arrived late.
    """

    def __init__(self, scorer: Scorer, run: StreamingRun):
        self._scorer, self._run = scorer, run
        self.stores = MissionStores(
            scorer.missions.rows.sparkSession,
            run.out,
            f"{OUTBOX_SCHEMA}, places ARRAY<BIGINT>",
        )

    def start(self, segments: DataFrame) -> StreamingQuery:
        return self._run.start("monitor", segments, self._score)

    def _score(self, segments: DataFrame, batch_id: int) -> None:
        result = self._scorer.score(
            self._scorer.offer(segments.select("file_path", "location"))
        )
        alerts = pin(
            select_alerts(
                self._placed(result.hits, segments), [*MISSION_FILE_KEY, "places"]
            )
        )
        existing_alerts = (
            self.stores.outbox.read_near(alerts)
            .select(*MISSION_FILE_KEY, "places")
            .toDF("owner", "source", "heard")
        )
        within_tolerance = "exists(zip_with(places, heard, (now, then) -> abs(now - then)), shift -> 2 * shift <= clip_us)"
        is_duplicate = expr(
            f"mission = owner AND file_path = source AND {within_tolerance}"
        )
        self.stores.rejects.update(result.rejects, result.pairs())
        self.stores.outbox.write(
            alerts.join(existing_alerts, is_duplicate, "left_anti")
        )
        self.stores.store_results(result)

    def _placed(self, hits: DataFrame, segments: DataFrame) -> DataFrame:
        # A file that has grown since its manifest row was written matches no layout. It alerts on its next manifest row.
        version_keys = ["file_path", "n_samples"]
        hop_ms = self._scorer.analysis.hop_ms
        layouts = segments.select(
            *version_keys, "sample_rate", "chunk_offsets", "chunk_times"
        ).dropDuplicates(version_keys)
        if self._scorer.analysis.common_rate:
            layouts = _rescale_layouts(layouts, self._scorer.analysis.common_rate)
        enriched_hits = self._scorer.library.lookup.select("mission", "n_frames").join(
            hits.join(layouts, version_keys), ["mission"]
        )
        hop_sql = f"((sample_rate * {hop_ms}L + 500) div 1000)"
        sample_offsets_sql = f"transform(array(0, n_frames div 2, n_frames - 1), frame -> (lag + frame) * {hop_sql})"
        chunk_idx_sql = (
            "greatest(size(filter(chunk_offsets, offset -> offset <= sample)) - 1, 0)"
        )
        event_time_sql = f"chunk_times[{chunk_idx_sql}] + (sample - chunk_offsets[{chunk_idx_sql}]) * 1000000 div sample_rate"
        event_times = expr(
            f"transform({sample_offsets_sql}, sample -> {event_time_sql})"
        )
        return enriched_hits.withColumns(
            {"places": event_times, "clip_us": col("n_frames") * hop_ms * 1000}
        )


def _rescale_layouts(layouts: DataFrame, target_rate: int) -> DataFrame:
    """Convert each segment's sample count and chunk offsets to the target sample rate."""
    rescaled_columns = {
        "n_samples": expr(
            f"(n_samples * {target_rate} + sample_rate - 1) div sample_rate"
        ),
        "chunk_offsets": expr(
            f"transform(chunk_offsets, offset -> offset * {target_rate} div sample_rate)"
        ),
        "sample_rate": lit(target_rate),
    }
    return layouts.withColumns(rescaled_columns).dropDuplicates(
        ["file_path", "n_samples"]
    )
