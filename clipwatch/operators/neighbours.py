"""Exact k-nearest-neighbour search for a small set of signature frames in an archive of any size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from clipwatch.kernels.linear import squared_distances
from clipwatch.operators.frames import SERIES
from clipwatch.operators.ordering import top_rows
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.operators.signatures import SIGNATURE_KEYS, TemplateLibrary

_DISTANCE_TOLERANCE = 1e-9
_FRAMES_PER_CELL = 6


class _NeighbourIndex:
    """Clusters a section's centred frames into coarse cells and tracks each frame's k smallest squared distances per task."""

    def __init__(
        self, frame_idx: list[int], features: list[float], mean: list[float], count: int
    ):
        self.frame_idx = np.array(frame_idx)
        self.frames = np.reshape(features, (len(frame_idx), -1)) - mean
        self.closest = np.full((len(frame_idx), count), np.inf)
        # Farthest-point sampling: each new centre is the frame farthest from its nearest existing centre.
        self.centres = self.frames[:1]
        while len(self.centres) * _FRAMES_PER_CELL < len(frame_idx):
            farthest_idx = (
                squared_distances(self.frames, self.centres).min(axis=1).argmax()
            )
            self.centres = np.vstack([self.centres, self.frames[farthest_idx]])
        self.cells = squared_distances(self.frames, self.centres).argmin(axis=1)
        self.offsets = np.linalg.norm(self.frames - self.centres[self.cells], axis=1)

    def within_reach(self, frames: np.ndarray) -> np.ndarray:
        """Return a mask of the frames close enough to a cell centre to possibly enter the top k of a frame in that cell."""
        radii = np.zeros(len(self.centres))
        np.maximum.at(
            radii, self.cells, self.offsets + np.sqrt(self.closest[:, -1].clip(0))
        )
        sq_distances = squared_distances(self.centres, frames)
        return (
            sq_distances
            <= radii[:, None] ** 2 + _DISTANCE_TOLERANCE**0.5 * (1 + sq_distances.max())
        ).any(axis=0)

    def contenders(
        self, frame_idx: np.ndarray, frames: np.ndarray
    ) -> ColumnBatch | None:
        """Update the task's running top k and return the candidate pairs that qualify for it, or None if none do."""
        in_range = self.within_reach(frames)
        if not in_range.any():
            return None
        frame_idx = frame_idx[in_range]
        frames = frames[in_range]
        sq_distances = squared_distances(self.frames, frames)
        tolerance = _DISTANCE_TOLERANCE * (1 + sq_distances.max())
        rows_to_update = np.flatnonzero(
            sq_distances.min(axis=1) <= self.closest[:, -1] + tolerance
        )
        if not len(rows_to_update):
            return None
        count = self.closest.shape[1]
        merged_sq_distances = np.hstack(
            [self.closest[rows_to_update], sq_distances[rows_to_update]]
        )
        self.closest[rows_to_update] = np.partition(
            merged_sq_distances, count - 1, axis=1
        )[:, :count]
        row_idx, candidate_idx = np.nonzero(
            sq_distances[rows_to_update]
            <= self.closest[rows_to_update, -1:] + tolerance
        )
        query_idx = rows_to_update[row_idx]
        distances = np.linalg.norm(
            self.frames[query_idx] - frames[candidate_idx], axis=1
        )
        # Duplicate frames can cause many ties; only a block's first `count` per signature frame can reach the top k.
        order = np.lexsort((frame_idx[candidate_idx], distances, query_idx))
        order = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < count]
        return {
            "signature_idx": self.frame_idx[query_idx[order]],
            "frame_idx": frame_idx[candidate_idx[order]],
            "distance": distances[order],
        }


def nearest_frames(blocks: DataFrame, sections: DataFrame, count: int) -> DataFrame:
    """Find the ``count`` centred series frames nearest to each centred frame of the ``modelled_sections``.

    Each series frame is first compared with a few cell centres. It is pruned if the triangle inequality rules it out of
    the task's top k, a bound that tightens as the task runs. The rest are compared with the signature frames, so the
    result is exact.
    """
    library = TemplateLibrary(
        sections, SIGNATURE_KEYS, ["frame_idx", "features", "mean"]
    )
    unpack = library.unpacker(partial(_NeighbourIndex, count=count))

    def search_block(
        bank, signatures, frame_idx: np.ndarray, features: np.ndarray, mean: np.ndarray
    ) -> Iterator[ColumnBatch]:
        frames = features.reshape(len(frame_idx), -1) - mean
        for key, index in unpack(bank, signatures):
            if batch := index.contenders(frame_idx, frames):
                yield key | batch

    schema = (
        f"{library.key_schema}, signature_idx BIGINT, frame_idx BIGINT, distance DOUBLE"
    )
    input_columns = ["bank", "signatures", "frame_idx", "features", "mean"]
    candidates = library.sweep(
        blocks,
        lambda df: map_rows(
            df, search_block, schema, keep=SERIES, inputs=input_columns
        ),
    )
    return top_rows(
        candidates,
        [*SIGNATURE_KEYS, "signature_idx"],
        "distance, series_id, frame_idx",
        count,
    )
