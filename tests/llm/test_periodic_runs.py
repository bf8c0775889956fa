import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwatch.llm import periodic_runs
from clipwatch.llm.batches import RaggedArray
from clipwatch.llm.common_extensions import LceIndex
from clipwatch.llm.periodic_runs import collapse_runs, find_runs
from clipwatch.llm.queries import run_summaries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    physical_plan,
    make_prose,
    sha256,
)


def reference_runs(words, min_length=24, min_repeats=3):
    """Find periodic runs by brute force, checking every period at every position."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[:-period] == word_ids[period:], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            min_periods.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def reference_collapse(text):
    raw_words = re.findall(r"[ \t-\r]*[^ \t-\r]+", text or "")
    runs = reference_runs([word.lstrip(" \t\n\v\f\r") for word in raw_words])
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = "".join(
        word for i, word in enumerate(raw_words) if i not in dropped_indices
    )
    return (
        len(raw_words),
        runs,
        collapsed_text + (text or "")[len("".join(raw_words)) :],
    )


def reference_summary(doc_id, text):
    _, runs, collapsed_text = reference_collapse(text)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    digests = sha256("".join("%d,%d,%d\n" % run for run in runs)), sha256(
        " ".join(re.findall(r"[^ \t-\r]+", collapsed_text))
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *digests,
    )


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 4))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def fibonacci_word(length):
    previous, word = "a", "ab"
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


# Synthetic periodic runs: below and at the minimum length, overlapping, nested, long-period and multiline.
REPETITIVE_TEXTS = [
    "la " * 23,
    "la " * 24,
    "la " * 24,
    "La la " * 12 + "la " * 30,
    f"{make_prose(1, 40)}\n"
    + ("ö\u00a0🙂 " * 30 + "stop\r\n") * 4
    + f"\t{make_prose(2, 9)}\v\f",
    f"{make_prose(3, 700)} " * 3 + make_prose(3, 100),
    " ".join(f"w{n % 9}" for n in range(26)),
    " ".join(fibonacci_word(1000)),
    *(" ".join(make_nested_repeats(random.Random(seed), 4)) for seed in range(40)),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(REPETITIVE_TEXTS, start=100),
    *[(None, "again " * 50)] * 2,
]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 60)
        ),
        max_size=4,
    )
)
def test_lce_index_matches_brute_force(segments):
    symbols = [0] + [
        symbol << 8 for pattern, n_repeats in segments for symbol in pattern * n_repeats
    ]
    pairs = [
        random.Random(seed).sample(range(len(symbols) + 1), 2) for seed in range(100)
    ]
    lce_lengths = LceIndex(np.array(symbols))(*np.array(pairs).T)
    assert lce_lengths.tolist() == [
        len(commonprefix([symbols[left:], symbols[right:]])) for left, right in pairs
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=90), min_size=1, max_size=4),
    st.integers(0, 9),
    st.integers(2, 4),
)
def test_runs_respect_sequence_boundaries_for_any_thresholds(
    rows, min_length, min_repeats
):
    sequences = RaggedArray.of_lists(rows, np.int32)
    expected = [
        [offset + start, length, period]
        for offset, row in zip(sequences.offsets, rows)
        for start, length, period in reference_runs(row, min_length, min_repeats)
    ]
    assert find_runs(sequences, min_length, min_repeats).T.tolist() == expected


def test_runs_are_independent_of_probe_batch_size(monkeypatch):
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 7)
    symbols = list(fibonacci_word(3000).encode())
    assert list(
        zip(*find_runs(RaggedArray.of_lists([symbols], np.int32), 24, 3))
    ) == reference_runs(symbols)


def test_collapses_runs_and_preserves_other_text_with_edge_case_rows(spark):
    collapsed_df = collapse_runs(documents(spark, ROWS).checkpoint())
    assert to_multiset(collapsed_df) == to_multiset(
        (doc_id, *reference_collapse(text)) for doc_id, text in ROWS
    )
    assert "Exchange" not in physical_plan(collapsed_df)


def test_collapses_multi_megabyte_run(spark):
    pattern = " ".join(f"w{n}" for n in range(100_000))
    collapsed_df = collapse_runs(
        documents(spark, [(1, f"start {f'{pattern} ' * 5}end"), (2, "a " * 1_000_000)])
    )
    expected = [
        (1, 500_002, [(1, 500_000, 100_000)], f"start {pattern} end"),
        (2, 10**6, [(0, 10**6, 1)], "a "),
    ]
    assert to_multiset(collapsed_df) == to_multiset(expected)


def test_summaries_match_reference(spark):
    assert to_multiset(run_summaries(documents(spark, ROWS))) == to_multiset(
        reference_summary(*row) for row in ROWS
    )


def test_empty_input_and_invalid_min_repeats(no_docs):
    assert run_summaries(no_docs).collect() == []
    with pytest.raises(ValueError, match="min_repeats"):
        collapse_runs(no_docs, min_repeats=1)
