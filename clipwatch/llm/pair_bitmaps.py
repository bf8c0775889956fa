"""Compressed bitmap index of which documents in a block contain each pair, and how many times.

Each document in a block has a *slot*, its bit position. Bit plane 0 of a pair is its document bitmap. The other planes
are bit slices of each document's occurrence count minus one, so most are empty. Only nonzero 64-bit words are stored,
each with a *position* that encodes its plane and its word index within the plane.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from clipwatch.llm.batches import RaggedArray

_WORDS_PER_PLANE = 64
_POSITIONS_PER_PAIR = 64 * _WORDS_PER_PLANE
_PLANE_WEIGHTS = np.append(1, 1 << np.arange(63))
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)

N_SLOTS = 64 * _WORDS_PER_PLANE


class Bitmaps(NamedTuple):
    """Bit plane ``words`` for many pairs. ``keys`` encodes each word's pair (high bits) and position (low bits)."""

    keys: np.ndarray
    words: np.ndarray

    @classmethod
    def of_postings(
        cls, pairs: np.ndarray, slots: np.ndarray, counts: np.ndarray
    ) -> Bitmaps:
        """Build bitmaps from (pair, slot, count) postings, which must be sorted by pair and slot."""
        keys = pairs * _POSITIONS_PER_PAIR + slots // 64
        bits = np.uint64(1) << (slots % 64).astype(np.uint64)
        planes = [cls(keys, bits)._combined()]
        remaining = counts - 1
        while len(nonzero := np.flatnonzero(remaining)):
            keys = keys[nonzero] + _WORDS_PER_PLANE
            bits = bits[nonzero]
            remaining = remaining[nonzero]
            odd = np.flatnonzero(remaining & 1)
            planes.append(cls(keys[odd], bits[odd])._combined())
            remaining >>= 1
        return cls.union(planes)

    @classmethod
    def union(cls, bitmaps: Sequence[Bitmaps]) -> Bitmaps:
        """Merge with bitwise OR. Counts are correct only if no two inputs cover the same pair, plane and document."""
        keys, words = map(np.concatenate, zip(*bitmaps))
        order = np.argsort(keys, kind="stable")
        return cls(keys[order], words[order])._combined()

    def _combined(self) -> Bitmaps:
        starts = np.flatnonzero(np.diff(self.keys, prepend=-1))
        return Bitmaps(self.keys[starts], np.bitwise_or.reduceat(self.words, starts))

    def by_pair(self) -> tuple[np.ndarray, RaggedArray, RaggedArray]:
        """Return the distinct pairs, along with the positions and words grouped by pair."""
        pairs, positions = np.divmod(self.keys, _POSITIONS_PER_PAIR)
        offsets = np.append(np.flatnonzero(np.diff(pairs, prepend=-1)), len(pairs))
        return (
            pairs[offsets[:-1]],
            RaggedArray(positions.astype("<u2"), offsets),
            RaggedArray(self.words.astype("<u8"), offsets),
        )


def popcounts(
    positions: RaggedArray, words: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document frequency and total occurrence count of each pair."""
    planes = positions.values // _WORDS_PER_PLANE
    bit_counts = np.bitwise_count(words.values).astype(np.int64)
    starts = positions.offsets[:-1]
    return np.add.reduceat(bit_counts * (planes == 0), starts), np.add.reduceat(
        bit_counts * _PLANE_WEIGHTS[planes], starts
    )


def sum_scores_by_slot(
    positions: RaggedArray, words: RaggedArray, scores: np.ndarray
) -> np.ndarray:
    """Sum pair scores per document, weighted by occurrence count. ``scores`` has one row per score type.

    To avoid unpacking the bitmaps, scores are aggregated by byte position and value, then distributed to the set bits.
    """
    planes, word_indices = np.divmod(
        positions.values.astype(np.int64), _WORDS_PER_PLANE
    )
    weighted_scores = (
        np.repeat(scores, positions.lengths, axis=1) * _PLANE_WEIGHTS[planes]
    )
    sums = np.zeros((len(scores), N_SLOTS // 8 * 256), np.int64)
    for byte_index, byte_values in enumerate(
        words.values.view(np.uint8).reshape(-1, 8).T
    ):
        bins = (word_indices * 8 + byte_index) * 256 + byte_values
        for sum_row, score_row in zip(sums, weighted_scores):
            np.add.at(sum_row, bins, score_row)
    return (sums.reshape(-1, 256) @ _BYTE_TO_BITS).reshape(len(scores), N_SLOTS)
