import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clipwatch.llm import words
from clipwatch.llm.bpe import (
    SPLIT_PATTERN,
    PieceEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from clipwatch.llm.queries import MULTILINGUAL_RANKS, bpe_round_trip
from clipwatch.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    physical_plan,
    make_prose,
    read_parquet_rows,
)

RANKS = resolve_vocabulary_path(MULTILINGUAL_RANKS)


@cache
def library():
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(RANKS),
        special_tokens={},
    )


@cache
def piece_encoder():
    return PieceEncoder(read_ranks(RANKS))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text() | st.text("ab '\n =.sé1", max_size=80), max_size=5))
def test_encoding_matches_tiktoken(texts):
    ids = words.WordCache(piece_encoder(), np.int32)(pa.array(texts, pa.binary()))
    assert ids.to_lists().to_pylist() == [
        library().encode_ordinary(text) for text in texts
    ]


def test_equal_ranks_merge_left_to_right():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256}
    assert PieceEncoder(ranks)(["aaaaa"]).values.tolist() == [256, 256, ord("a")]


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshrdlu", "aéя字"])
@pytest.mark.parametrize(
    ("n_pieces", "length"), [(1, 60_000), (15, 300), (17, 300), (400, 20)]
)
def test_token_ids_are_independent_of_batch_size(letters, n_pieces, length):
    rng = np.random.default_rng(length)
    texts = [
        "".join(rng.choice(list(letters), length + n % 11)) for n in range(n_pieces)
    ]
    assert piece_encoder()(texts).to_lists().to_pylist() == [
        library().encode_ordinary(text) for text in texts
    ]


def test_long_piece_avoids_per_merge_array_operations(monkeypatch):
    calls, original_leaves = [], PieceEncoder._leaves
    monkeypatch.setattr(
        PieceEncoder, "_leaves", lambda *args: calls.append(1) or original_leaves(*args)
    )
    assert len(piece_encoder()(["thereafter" * 1000]).values) < 5000 and len(calls) == 1


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(words, "_CACHED_WORDS", 100)
    encode = words.WordCache(piece_encoder(), np.int32)
    for text in [make_prose(seed % 4, 10 if seed % 7 else 500) for seed in range(30)]:
        assert encode(
            pa.array([text], pa.binary())
        ).values.tolist() == library().encode_ordinary(text)


def test_edge_case_rows_round_trip_without_shuffle(odd_docs):
    encoded_df = encode_texts(odd_docs, RANKS, round_trip=True)
    expected = [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(encoded_df) == to_multiset(expected)
    assert to_multiset(decode_ids(encoded_df, RANKS)) == to_multiset(
        (doc_id, text_bytes) for doc_id, _, text_bytes in expected
    )
    assert "hashpartitioning" not in physical_plan(encoded_df)


def test_unknown_ids_decode_to_replacement_character(spark):
    valid_ids = library().encode_ordinary("a")
    df = spark.createDataFrame(
        [(1, None), (2, [None, -5, 10**6, *valid_ids])], "doc_id INT, ids ARRAY<INT>"
    )
    assert to_multiset(decode_ids(df, RANKS)) == to_multiset(
        [(1, b""), (2, "���a".encode())]
    )


def test_empty_input(no_docs):
    assert decode_ids(encode_texts(no_docs, RANKS), RANKS).collect() == []


def test_job_matches_reference(spark, sample_data):
    def compute_expected_summary(text):
        ids = library().encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    expected = to_multiset(
        (doc_id, *compute_expected_summary(text))
        for doc_id, text in read_parquet_rows(sample_data)
    )
    assert to_multiset(bpe_round_trip(spark, sample_data)) == expected
