"""Streaming operators for feature frames: running statistics and matching on in-progress recordings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.kernels.alignment import Alignment
from clipwatch.kernels.linear import DECIMALS, round_half_up
from clipwatch.operators.frames import SERIES, WIDTH, assign_blocks
from clipwatch.operators.matching import PLAY_SCORE_RATIO, map_alignments
from clipwatch.operators.rows import ColumnBatch
from clipwatch.operators.signatures import TemplateLibrary
from clipwatch.session import pin, settings
from clipwatch.sources.tables import SnapshotTable, AppendOnlyTable
from clipwatch.streaming.queries import StreamingRun

_BLOCK_KEYS = [*SERIES, "start", "stop"]
_BLOCK_KEY_SCHEMA = "series_id STRING, start BIGINT, stop BIGINT"
_FRAMES_SCHEMA = "frame_idx ARRAY<BIGINT>, features ARRAY<DOUBLE>"

# Spark caps a stateful function's Arrow batches by row count only. Capping frames per row too keeps them under 8 MB.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "128"}
_FRAMES_PER_ROW = 512
_FRAMES_PER_PACK = 1 << 15

_MATCH_SCHEMA = "lag BIGINT, score DOUBLE"
_PROGRESS_SCHEMA = "needed DOUBLE, n_frames BIGINT, n_met BIGINT"
_PARTIAL_MATCH_PARTITIONS = 256


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow batches so that all but the last have at least ``_FRAMES_PER_PACK`` frames."""
    buffered, n_frames = [], 0
    for batch in batches:
        buffered.append(batch)
        n_frames += batch.num_rows
        if n_frames >= _FRAMES_PER_PACK:
            yield pa.concat_batches(buffered)
            buffered, n_frames = [], 0
    if n_frames:
        yield pa.concat_batches(buffered)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each coalesced batch and pack its frames into a few rows per block before the shuffle."""
    for batch in _coalesce_batches(batches):
        series_codes = batch["series_id"].dictionary_encode().indices
        sort_keys = np.array([batch["frame_idx"], batch["start"], series_codes])
        order = np.lexsort(sort_keys)
        key_changed = np.diff(sort_keys[:, order], prepend=-1) != 0
        is_distinct = key_changed.any(axis=0)
        frames = batch.take(order[is_distinct])
        is_row_start = key_changed[1:, is_distinct].any(axis=0)
        is_row_start[::_FRAMES_PER_ROW] = True
        row_starts = np.flatnonzero(is_row_start)
        offsets = np.append(row_starts, frames.num_rows).astype(np.int32)
        blocks = frames.select(_BLOCK_KEYS).take(row_starts)
        blocks = blocks.append_column(
            "frame_idx", pa.ListArray.from_arrays(offsets, frames["frame_idx"])
        )
        yield blocks.append_column(
            "features",
            pa.ListArray.from_arrays(offsets * WIDTH, frames["features"].flatten()),
        )


def stream_updated_blocks(
    frames: DataFrame,
    overlap: int,
    summarise: Callable[..., ColumnBatch] = dict,
    schema: str = f"{_FRAMES_SCHEMA}, fresh ARRAY<BOOLEAN>",
) -> DataFrame:
    """Return a stateful stream of the blocks that received new frames, with those frames flagged in ``fresh``.

    Each block's state holds a bitmap of received frames, plus features for only the frames within ``overlap``
    of a missing frame. These buffered frames are re-emitted with the new ones, so every window of
    ``overlap + 1`` positions is emitted in full as soon as its last frame arrives.

    ``summarise(frame_idx, features, fresh)`` can aggregate a block into a different output ``schema``, in which
    case its frames never leave the Python worker that updates the state.
    """

    def get_buffer_mask(seen: np.ndarray) -> np.ndarray:
        missing_cumsum = np.cumsum(np.pad(~seen, (overlap + 1, overlap)))
        return seen & (missing_cumsum[2 * overlap + 1 :] > missing_cumsum[: len(seen)])

    def update_block_state(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        _, start, stop = key
        origin = start - overlap
        seen = np.zeros(stop - origin, dtype=bool)
        features = np.empty((stop - origin, WIDTH))
        if state.exists:
            stored_overlap, bitmap, buffered_features = state.get
            if stored_overlap != overlap:
                raise ValueError(
                    "The longest signature has changed since the stream began; use a new output folder"
                )
            seen = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), count=len(seen)
            ).astype(bool)
            features[get_buffer_mask(seen)] = np.frombuffer(buffered_features).reshape(
                -1, WIDTH
            )
        received = np.zeros_like(seen)
        for pdf in pdfs:
            positions = np.concatenate(pdf["frame_idx"].to_numpy()) - origin
            features[positions] = np.concatenate(pdf["features"].to_numpy()).reshape(
                -1, WIDTH
            )
            received[positions] = True
        fresh = received & ~seen
        if fresh.any():
            updated_seen = seen | fresh
            state.update(
                (
                    overlap,
                    np.packbits(updated_seen).tobytes(),
                    features[get_buffer_mask(updated_seen)].tobytes(),
                )
            )
            output_idx = np.flatnonzero(fresh | get_buffer_mask(seen))
            frames = {
                "frame_idx": output_idx + origin,
                "features": features[output_idx].ravel(),
                "fresh": fresh[output_idx],
            }
            yield pd.DataFrame([dict(zip(_BLOCK_KEYS, key)) | summarise(**frames)])

    packed = assign_blocks(frames, SERIES, overlap).mapInArrow(
        _pack, f"{_BLOCK_KEY_SCHEMA}, {_FRAMES_SCHEMA}"
    )
    return packed.groupBy(*_BLOCK_KEYS).applyInPandasWithState(
        update_block_state,
        outputStructType=f"{_BLOCK_KEY_SCHEMA}, {schema}",
        stateStructType="overlap BIGINT, seen BINARY, held BINARY",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def _compute_moments(
    frame_idx: np.ndarray, features: np.ndarray, fresh: np.ndarray
) -> ColumnBatch:
    new_frames = features.reshape(len(frame_idx), WIDTH)[fresh]
    return {
        "n_frames": len(new_frames),
        "means": new_frames.mean(0),
        "variances": new_frames.var(0),
    }


class StationMoments:
    """Maintains the running count, mean and variance of each feature per station in ``table``."""

    def __init__(self, spark: SparkSession, run: StreamingRun):
        self._run = run
        schema = (
            "station STRING, dim INT, n_frames BIGINT, mean DOUBLE, variance DOUBLE"
        )
        self.table = SnapshotTable(
            spark, f"{run.out}/station_moments", schema, ["station", "dim"]
        )

    def start(self, frames: DataFrame) -> StreamingQuery:
        blocks = stream_updated_blocks(
            frames,
            0,
            _compute_moments,
            "n_frames BIGINT, means ARRAY<DOUBLE>, variances ARRAY<DOUBLE>",
        )
        by_dim = blocks.selectExpr("*", "posexplode(means) AS (dim, mean)")
        station_sql = "substring_index(series_id, '_', 1) AS station"
        partial_moments = by_dim.selectExpr(
            station_sql, "dim", "n_frames", "mean", "variances[dim] AS variance"
        )
        with settings(frames.sparkSession, _SMALL_ARROW_BATCH_CONF):
            return self._run.start(
                "station_moments", partial_moments, self._merge, stateful=True
            )

    def _merge(self, partial_moments: DataFrame, batch_id: int) -> None:
        combined = partial_moments.unionByName(self.table.read(batch_id - 1))
        mean = "sum(n_frames * mean) / sum(n_frames)"
        between_group_variance = (
            f"greatest(sum(n_frames * mean * mean) / sum(n_frames) - pow({mean}, 2), 0)"
        )
        variance = (
            f"sum(n_frames * variance) / sum(n_frames) + {between_group_variance}"
        )
        merged = combined.groupBy(*self.table.keys).agg(
            *to_aliased_columns(n_frames="sum(n_frames)", mean=mean, variance=variance)
        )
        self.table.write(merged, batch_id)


def _get_completed_alignments(
    alignment: Alignment, fresh: np.ndarray
) -> ColumnBatch | None:
    """Return the alignments completed by new frames. Unsplit signatures must also exceed the score threshold."""
    template = alignment.template
    scores = alignment.raw_scores()
    threshold = PLAY_SCORE_RATIO * template.self_score
    is_match = (round_half_up(scores) > threshold) | (not template.is_whole)
    if not is_match.any():
        return None
    is_match &= alignment.overlaps() == len(template.offsets)
    is_match &= alignment.overlaps(fresh) > 0
    frame_counts = {"n_frames": template.n_frames, "n_met": len(template.offsets)}
    return {
        "lag": alignment.lags[is_match],
        "score": scores[is_match],
        "needed": threshold,
        **frame_counts,
    }


class FrameMatcher:
    """Appends each alignment above the score threshold to ``table`` in the micro-batch that completes it.

    An alignment is complete when every signature frame overlaps a received frame. Templates sum to zero, so its
    score is independent of the series mean, which is not yet known. ``partial_matches`` is only used when a
    signature is split into widely spaced templates, to accumulate their scores as each one completes.
    """

    def __init__(self, library: TemplateLibrary, run: StreamingRun):
        self._library, self._run = library, run
        spark = library.rows.sparkSession
        self._keys = [*SERIES, *library.keys, "lag"]
        schema = f"series_id STRING, {library.key_schema}, {_MATCH_SCHEMA}"
        partition_key = expr(
            f"pmod(hash(series_id, shiftright(lag, 20)), {_PARTIAL_MATCH_PARTITIONS})"
        )
        self._partial = AppendOnlyTable(
            spark,
            f"{run.out}/partial_matches",
            f"{schema}, {_PROGRESS_SCHEMA}",
            self._keys,
            part=partition_key,
        )
        self.table = AppendOnlyTable(
            spark, f"{run.out}/frame_matches", schema, self._keys
        )

    def start(self, frames: DataFrame) -> StreamingQuery:
        blocks = stream_updated_blocks(frames, self._library.reach)
        with settings(frames.sparkSession, _SMALL_ARROW_BATCH_CONF):
            return self._run.start("frame_matches", blocks, self._match, stateful=True)

    def _match(self, blocks: DataFrame, batch_id: int) -> None:
        uncentred = blocks.withColumn("mean", lit(0.0))
        candidates = map_alignments(
            uncentred,
            self._library,
            _get_completed_alignments,
            f"{_MATCH_SCHEMA}, {_PROGRESS_SCHEMA}",
            inputs=["fresh"],
        )
        if self._library.has_split_signatures:
            candidates = pin(candidates)
            partial_matches = candidates.unionByName(
                self._partial.read_matching(candidates, before=batch_id)
            )
            aggregations = to_aliased_columns(score="sum(score)", n_met="sum(n_met)")
            candidates = pin(
                partial_matches.groupBy(*self._keys, "needed", "n_frames").agg(
                    *aggregations
                )
            )
            self._partial.write(candidates.where("n_met < n_frames"), batch_id)
        matches = candidates.withColumn("score", F.round("score", DECIMALS)).where(
            "n_met = n_frames AND score > needed"
        )
        self.table.write(matches, batch_id)
