import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clipwatch.llm import token_alignment
from clipwatch.llm.batches import RaggedArray
from clipwatch.llm.pair_bitmaps import N_SLOTS, Bitmaps, popcounts, sum_scores_by_slot
from clipwatch.llm.queries import COUNTING_VOCABULARY, PIECE_MODEL, aligned_tokenizers
from clipwatch.llm.token_alignment import (
    index_links,
    count_pairs,
    parse_groups,
    score_documents,
)
from clipwatch.llm.token_groups import ID_BITS, count_links
from clipwatch.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    sha256,
    read_parquet_rows,
)

VOCABULARIES = resolve_vocabulary_path(COUNTING_VOCABULARY), resolve_vocabulary_path(
    PIECE_MODEL
)
A = Tokenizer.from_file(VOCABULARIES[0])
B = SentencePieceProcessor(model_file=VOCABULARIES[1])
A.encode_special_tokens = True


def piece_bytes(number):
    piece = B.id_to_piece(number)
    return (
        bytes.fromhex(piece[3:5])
        if B.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


@cache
def plain_groups(text):
    """Encode the full text with both tokenizers and group IDs at shared boundaries. Byte-level tokens have one character per byte."""
    a_encoding = A.encode(f" {text}", add_special_tokens=False)
    b_ids = B.encode(text or "")
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return []
    offset_maps = [dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))]
    offset_maps.append(
        dict(zip(accumulate(len(piece_bytes(token_id)) for token_id in b_ids), b_ids))
    )
    groups = [([], [])]
    for end in sorted(offset_maps[0] | offset_maps[1]):
        for ids, id_by_end in zip(groups[-1], offset_maps):
            ids += [id_by_end[end]] if end in id_by_end else []
        groups += [([], [])] * all(end in id_by_end for id_by_end in offset_maps)
    return groups[:-1]


@cache
def plain_links(text):
    links = Counter()
    for a_counts, b_counts in (map(Counter, group) for group in plain_groups(text)):
        links.update(
            {(a, b): a_counts[a] * b_counts[b] for a in a_counts for b in b_counts}
        )
    return links


def reference_counts(rows):
    n_docs = Counter()
    n_links = Counter()
    max_docs = defaultdict(int)
    for _, text in rows:
        n_docs.update(plain_links(text).keys())
        n_links.update(plain_links(text))
    for (a, _), count in n_docs.items():
        max_docs[a] = max(max_docs[a], count)
    return {
        pair: (count, n_links[pair], count == max_docs[pair[0]])
        for pair, count in n_docs.items()
    }


def reference_scores(rows):
    counts = reference_counts(rows)
    for doc_id, text in rows:
        groups, links = plain_groups(text), plain_links(text)
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        token_counts = (sum(len(group[side]) for group in groups) for side in (0, 1))
        scores = (
            sum(n_links * counts[pair][field] for pair, n_links in links.items())
            for field in (2, 0)
        )
        yield doc_id, *token_counts, len(
            groups
        ), serialized_groups, links.total(), *scores


def make_mixed_text(seed):
    """Return random text that exercises transitions between character classes."""
    fragments = [
        *" \n\r\t.,;:!?'a7é東🙂\x00\x1c\x85\u00a0\u3000\ufffd",
        "  ",
        "'s",
        ");",
        "the",
        "=" * 9,
    ]
    return "".join(
        random.Random(seed).choices([*fragments, "<s>", "<unk>", "<0x0A>"], k=seed % 60)
    )


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (50, "a ▁b"),
        (51, " "),
        *((doc_id, make_mixed_text(doc_id)) for doc_id in range(100, 1500)),
    ]
    index = index_links(documents(spark, rows), *VOCABULARIES)
    assert to_multiset(score_documents(index)) == to_multiset(reference_scores(rows))
    assert to_multiset(count_pairs(index)) == to_multiset(
        (*pair, *counts) for pair, counts in reference_counts(rows).items()
    )
    parsed = (
        index.documents.filter("doc_id BETWEEN 50 AND 200")
        .select("doc_id", parse_groups("groups"))
        .collect()
    )
    assert all(
        [tuple(group) for group in groups] == plain_groups(dict(rows)[doc_id])
        for doc_id, groups in parsed
    )


@pytest.mark.parametrize("block_words", [1 << 19, 50])
def test_skewed_input_across_many_blocks(spark, monkeypatch, block_words):
    monkeypatch.setattr(token_alignment, "_BLOCK_WORDS", block_words)
    monkeypatch.setattr(token_alignment, "_BYTES_AT_ONCE", 8 * N_SLOTS)
    rows = [
        (doc_id, make_prose(doc_id, 4) if doc_id % 3 else "hot hot hot")
        for doc_id in range(15_000)
    ]
    index = index_links(documents(spark, rows), *VOCABULARIES)
    assert index.documents.select("block").distinct().count() >= 6
    assert to_multiset(score_documents(index)) == to_multiset(reference_scores(rows))


def test_long_texts(spark):
    rows = [(1, make_prose(1, 300_000)), (2, "-" + "=" * 50_001)]
    assert to_multiset(
        score_documents(index_links(documents(spark, rows), *VOCABULARIES))
    ) == to_multiset(reference_scores(rows))


def test_large_group_is_counted_without_materializing_cross_product():
    codes = [5 << 2] * 10**6 + [6 << 2 | 1] + [7 << 2 | 2] * 10**6 + [7 << 2 | 3]
    pairs, _, counts = count_links(RaggedArray.of_lists([codes], np.int32))
    assert dict(zip(pairs, counts)) == {
        5 << ID_BITS | 7: 10**6 * (10**6 + 1),
        6 << ID_BITS | 7: 10**6 + 1,
    }


def test_bitmap_union_preserves_counts():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 2, (5, N_SLOTS)) * rng.choice(
        [1, 1, 2, 3, 9, 2**40 + 1], (5, N_SLOTS)
    )
    indices_by_parity = (
        np.nonzero(counts * (np.arange(N_SLOTS) % 2 == parity)) for parity in (0, 1)
    )
    pairs, positions, words = Bitmaps.union(
        [
            Bitmaps.of_postings(*indices, counts[indices])
            for indices in indices_by_parity
        ]
    ).by_pair()
    assert np.array_equal(
        popcounts(positions, words), [(counts > 0).sum(1), counts.sum(1)]
    )
    assert np.array_equal(
        sum_scores_by_slot(positions, words, np.array([pairs + 2**15])),
        [(pairs + 2**15) @ counts],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "▁")]])
def test_empty_input_or_no_tokens(spark, rows):
    scores = score_documents(index_links(documents(spark, rows), *VOCABULARIES))
    assert to_multiset(scores) == to_multiset(
        (doc_id, 0, 0, 0, "", 0, 0, 0) for doc_id, _ in rows
    )


def test_job_matches_reference(spark, sample_data):
    expected = (
        (*row[:4], *row[5:], row[4] and sha256(row[4]))
        for row in reference_scores(read_parquet_rows(sample_data))
    )
    assert to_multiset(aligned_tokenizers(spark, sample_data)) == to_multiset(expected)
