"""Detect and collapse periodic runs: spans of text in which a word sequence of any length repeats consecutively.

In a run with period q, a long span of words matches the span q words later. Each period therefore only needs probing
at evenly spaced positions, and the probe count decreases harmonically as the period grows. One forward and one
backward longest common extension (LCE) query extend a probe to the full run. A text of n words takes about n log n
probes regardless of its content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clipwatch.llm.batches import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    ranges,
    iter_row_slices,
)
from clipwatch.llm.common_extensions import LceIndex
from clipwatch.llm.words import WHITESPACE_SPLIT_CLASSES, split_words

_PROBES_AT_ONCE = 1 << 18
_RESULT_SCHEMA = "n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, text STRING"


def collapse_runs(
    docs: DataFrame, min_words: int = 24, min_repeats: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, and ``text`` with every run collapsed to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal periodic span with a
    ``length`` of at least ``min_words``, whose smallest ``period`` repeats at least ``min_repeats`` times. Runs are
    sorted by ``start``, then by period, and may overlap or nest. A word and its preceding whitespace are removed if
    the word falls in any run after that run's first period. The rest of the text is unchanged.

    Null texts are treated as empty and have no runs. Each input row produces one output row, including duplicates and
    rows with null ids. Long texts are searched in full for every period, other columns are ignored, and empty input
    produces empty output. No shuffle is required.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")

    def collapse_batch(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        words, offsets = split_words(texts, WHITESPACE_SPLIT_CLASSES)
        symbols = RaggedArray(words.dictionary_encode().indices.to_numpy(), offsets)
        start, length, period = find_runs(symbols, min_words, min_repeats)
        starts_by_text = RaggedArray(start, np.searchsorted(start, offsets))
        fields = {
            "start": start - offsets[starts_by_text.owners],
            "length": length,
            "period": period,
        }
        runs = pa.ListArray.from_arrays(
            starts_by_text.offsets.astype(np.int32),
            pa.record_batch(fields).to_struct_array(),
        )
        collapsed = (
            _remove_word_ranges(texts, words, start + period, start + length)
            if len(start)
            else texts
        )
        return {"n_words": symbols.lengths, "runs": runs, "text": collapsed}

    return map_texts(docs, collapse_batch, _RESULT_SCHEMA)


def find_runs(sequences: RaggedArray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return the starts, lengths and periods of the runs in all sequences. Starts index into ``sequences.values``."""
    # Prepend a unique sentinel to each sequence so that LCE queries stop at sequence boundaries.
    n_sequences = len(sequences)
    symbols = np.insert(
        sequences.values + n_sequences, sequences.offsets[:-1], np.arange(n_sequences)
    )
    starts = sequences.offsets[:-1] + np.arange(n_sequences) + 1
    forward_lce = LceIndex(symbols)
    backward_lce = LceIndex(symbols[::-1])

    run_batches = [np.empty((3, 0), np.int64)]
    for position, period, stride in _iter_matching_probes(
        symbols, starts, sequences.lengths, min_length, min_repeats
    ):
        left_extension = backward_lce(
            len(symbols) - position, len(symbols) - position - period
        )
        # Several probes can hit the same long run, so keep only the first.
        position, period, stride, left_extension = (
            column[left_extension < stride]
            for column in (position, period, stride, left_extension)
        )
        match_length = left_extension + forward_lce(position, position + period)
        run_batches.append(
            np.array([position - left_extension, match_length + period, period])[
                :, match_length >= stride
            ]
        )

    # Multiples of a run's period match the same span. Deduplicate, keeping the smallest period.
    runs = np.hstack(run_batches)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    runs[0] -= np.searchsorted(starts, runs[0], side="right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_matching_probes(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
    min_repeats: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the position, period and stride of the probes whose symbol repeats one period later.

    A run has at least ``stride`` consecutive matching positions, so at least one of them is probed.
    """
    candidate_periods = ranges(
        np.ones_like(lengths), np.where(lengths < min_length, 0, lengths // min_repeats)
    )
    periods = candidate_periods.values
    sequence_indices = candidate_periods.owners
    strides = np.maximum(min_length, min_repeats * periods) - periods
    n_probes = (lengths[sequence_indices] - periods) // strides
    origins = starts[sequence_indices] - 1
    for batch_slice in iter_row_slices(n_probes, _PROBES_AT_ONCE):
        counts = n_probes[batch_slice]
        origin, period, stride = (
            np.repeat(column[batch_slice], counts)
            for column in (origins, periods, strides)
        )
        position = origin + ranges(np.ones_like(counts), counts).values * stride
        matching = np.flatnonzero(symbols[position] == symbols[position + period])
        yield position[matching], period[matching], stride[matching]


def _remove_word_ranges(
    texts: pa.Array, words: pa.Array, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove the words in each ``[start, stop)`` range, along with the whitespace preceding each word."""
    text_bytes = RaggedArray.of_binary(texts)
    non_whitespace = np.flatnonzero(
        np.frombuffer(
            text_bytes.values.tobytes().translate(WHITESPACE_SPLIT_CLASSES), bool
        )
    )
    byte_starts, byte_stops = (
        np.sort(non_whitespace[RaggedArray.of_binary(words).offsets[indices] - 1] + 1)
        for indices in (starts, stops)
    )
    boundaries = np.unique(
        np.concatenate([text_bytes.offsets, byte_starts, byte_stops])
    )
    keep_mask = byte_starts.searchsorted(
        boundaries[:-1], side="right"
    ) == byte_stops.searchsorted(boundaries[:-1], side="right")
    retained_segments = RaggedArray(text_bytes.values, boundaries).take(
        np.flatnonzero(keep_mask)
    )
    return retained_segments.joined(
        lengths_to_offsets(keep_mask)[boundaries.searchsorted(text_bytes.offsets)]
    ).to_binary()
