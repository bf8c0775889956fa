"""Longest common extension (LCE) queries over a sequence, indexing only about a fifth of its suffixes.

Suffixes are sampled with a difference cover (Burkhardt and Kärkkäinen, 2003), so for any two positions there is a
small offset that moves both onto sampled positions. A query compares symbols directly up to that offset, then gets the
longest common prefix (LCP) of the two sampled suffixes from a sparse-table range minimum query over the LCP array.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every residue modulo 31 is the difference of two of these.
_MODULUS = 31
_DIFFERENCE_COVER = np.array([0, 1, 3, 8, 12, 18])

_IS_SAMPLED = sliding_window_view(
    np.isin(np.arange(2 * _MODULUS - 1) % _MODULUS, _DIFFERENCE_COVER), _MODULUS
)
_STEP_TO_SAMPLES = (_IS_SAMPLED[:, None] & _IS_SAMPLED).argmax(axis=2)


class LceIndex:
    """An LCE index over a sequence of non-negative 32-bit integers."""

    def __init__(self, symbols: np.ndarray):
        n_periods = len(symbols) // _MODULUS + 2
        # Pad with distinct sentinels so that comparisons cannot run out of bounds.
        padding = -1 - np.arange((n_periods + 1) * _MODULUS - len(symbols))
        self._symbols = np.concatenate([symbols, padding], dtype=np.int32)
        sample_positions = (
            np.arange(n_periods)[:, None] * _MODULUS + _DIFFERENCE_COVER
        ).ravel()
        prefixes = sliding_window_view(self._symbols, _MODULUS)[sample_positions]
        ranks = _rank_by_prefix_doubling(prefixes)
        self._places = ranks[-1]
        self._minima = _build_sparse_table(_build_lcp_array(prefixes, ranks))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions. The two positions in a pair must differ."""
        sample_offsets = _STEP_TO_SAMPLES[left % _MODULUS, right % _MODULUS]
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(sample_offsets)
        offset = 0
        while len(active):
            active = active[
                self._symbols[left[active] + offset]
                == self._symbols[right[active] + offset]
            ]
            lengths[active] = offset = offset + 1
            active = active[sample_offsets[active] > offset]
        matched = np.flatnonzero(lengths == sample_offsets)
        lengths[matched] += self._of_samples(
            left[matched] + sample_offsets[matched],
            right[matched] + sample_offsets[matched],
        )
        return lengths

    def _of_samples(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod([left, right], _MODULUS)
        ranks = self._places[
            periods * len(_DIFFERENCE_COVER) + _DIFFERENCE_COVER.searchsorted(residues)
        ]
        low, high = ranks.min(axis=0), ranks.max(axis=0)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _rank_by_prefix_doubling(prefixes: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by their first 1, 2, 4, ... periods until all ranks are unique.

    This works because advancing a sampled position by one period gives another sampled position.
    """
    ranks = [_ranks(prefixes.view(f"S{prefixes[0].nbytes}").ravel())]
    while ranks[-1].max() < len(prefixes) - 1:
        keys = ranks[-1].astype(np.int64) * len(prefixes)
        offset = len(_DIFFERENCE_COVER) << len(ranks) - 1
        keys[:-offset] += ranks[-1][offset:]
        ranks.append(_ranks(keys))
    return ranks


def _build_lcp_array(prefixes: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return the LCP length of each sampled suffix and its successor in sorted order."""
    suffix_array = np.argsort(ranks[-1])
    left = suffix_array[:-1]
    right = suffix_array[1:]
    offsets = np.zeros(len(suffix_array) - 1, np.int64)
    for level in reversed(range(len(ranks) - 1)):
        offsets += (ranks[level][left + offsets] == ranks[level][right + offsets]) * (
            len(_DIFFERENCE_COVER) << level
        )
    return offsets // len(_DIFFERENCE_COVER) * _MODULUS + (
        prefixes[left + offsets] == prefixes[right + offsets]
    ).argmin(axis=1)


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a sparse table for range minimum queries. Entry ``[k, i]`` is the minimum of ``values[i : i + 2 ** k]``."""
    table = np.zeros((len(values).bit_length(), len(values)), np.int32)
    table[0] = values
    for level in range(len(table) - 1):
        half = 1 << level
        np.minimum(
            table[level, :-half], table[level, half:], out=table[level + 1, :-half]
        )
    return table
