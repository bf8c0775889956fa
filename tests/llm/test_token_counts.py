import random
from functools import cache

import pytest
from tokenizers import Tokenizer

from clipwatch.llm.queries import (
    COUNTING_VOCABULARY,
    TRAINING_VOCABULARY,
    token_budgets,
)
from clipwatch.llm.token_counts import (
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from clipwatch.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    read_parquet_rows,
)

VOCABULARY = resolve_vocabulary_path(COUNTING_VOCABULARY)


@cache
def library():
    return Tokenizer.from_file(VOCABULARY)


def n_tokens(text):
    return len(library().encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_encoding_each_prefix(spark):
    rng = random.Random(1)
    fragments = [
        *" \n\n\t'.,=aé1<|  \x1c🙂",
        "  ",
        "'re",
        "'ll",
        "'s",
        "the",
        "ing",
        "\r\n",
        "<|endoftext|>",
        "==",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        library().decode(rng.choices(range(50_256), k=8)).replace(" ", "")
        for _ in range(200)
    ]
    texts += [text for text in EDGE_CASE_TEXTS if text is not None and len(text) < 200]
    budgets = [0, 1, 7, 1000]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))),
        VOCABULARY,
        budgets,
        keep_prefixes=True,
    )
    prefix_columns = {
        "first_9": tokens_in_prefix("prefix_tokens", 9),
        "within_7": longest_prefix_within("prefix_tokens", 7),
    }
    rows = counts_df.withColumns(prefix_columns).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        counts = [n_tokens(text[:end]) for end in range(len(text) + 1)]
        max_lengths = [
            max(end for end, count in enumerate(counts) if count <= budget)
            for budget in budgets
        ]
        assert row.prefix_tokens == counts[1:], text
        assert (row.chars_within, row.first_9, row.within_7) == (
            max_lengths,
            n_tokens(text[:9]),
            max_lengths[2],
        )


def test_edge_case_rows(odd_docs):
    expected = [
        (doc_id, len((text or "").encode()), n_tokens(text), [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(count_tokens(odd_docs, VOCABULARY)) == to_multiset(expected)


def test_empty_input(no_docs):
    assert count_tokens(no_docs, VOCABULARY, [5]).collect() == []


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(no_docs, resolve_vocabulary_path(TRAINING_VOCABULARY))


def test_job_matches_reference(spark, sample_data):
    texts = dict(read_parquet_rows(sample_data))
    rows = token_budgets(spark, sample_data).collect()
    expected = [
        (doc_id, len(text.encode()), n_tokens(text), n_tokens(text) > 1024)
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    for text, prefix_length in (
        (texts[row.doc_id], row.chars_within_limit) for row in rows if row.over_limit
    ):
        assert (
            n_tokens(text[:prefix_length]) <= 1024 < n_tokens(text[: prefix_length + 1])
        )
