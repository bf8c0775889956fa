import re
from functools import cache
from itertools import count

import pytest
from pyspark.sql.functions import expr, lit
from xxhash import xxh64_intdigest

from clipwatch.llm.revisions import compare_revisions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    splitmix64_finalize,
    sha256,
)

EDIT_EXPR = "left(next.text, 40) || text"


@cache
def plain_digits(text):
    """Return the reference 4-bit MinHash value for each of the 256 bins."""
    word_hashes = [
        xxh64_intdigest(word, 42)
        for word in re.findall(rb"[^ \t-\r]+", text.encode().lower())
    ]
    multipliers = [splitmix64_finalize(position) | 1 for position in range(1, 6)]
    bin_minima = {}
    for shingle in {
        tuple(word_hashes[start : start + 5])
        for start in range(max(len(word_hashes) - 4, 1))
    }:
        shingle_hash = splitmix64_finalize(
            sum(
                word_hash * multiplier
                for word_hash, multiplier in zip(shingle, multipliers)
            )
        )
        bin_minima[shingle_hash >> 56] = min(
            bin_minima.get(shingle_hash >> 56, 2**64), shingle_hash >> 1
        )

    def find_nonempty_bin(empty_bin):
        return next(
            probe
            for attempt in count(1)
            if (probe := splitmix64_finalize(empty_bin + (attempt << 32)) % 256)
            in bin_minima
        )

    return [
        splitmix64_finalize(
            bin_minima[n if n in bin_minima else find_nonempty_bin(n)]
            ^ splitmix64_finalize(n + 1)
        )
        % 16
        for n in range(256)
    ]


def reference_fingerprint(text):
    return "".join(f"{plain_digits(text)[n ^ 15]:x}" for n in range(256))


def reference_similarity(text_a, text_b):
    return max(
        1
        - sum(a != b for a, b in zip(plain_digits(text_a), plain_digits(text_b))) / 240,
        0,
    )


def reference_comparisons(rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    sorted_rows = sorted(
        texts, key=lambda row: (row[0] is None, -(row[0] or 0), row[1])
    )
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        edited = next_text[:40] + text
        similarities = reference_similarity(text, edited), reference_similarity(
            text, next_text
        )
        yield doc_id, len(text), sha256(edited), reference_fingerprint(
            text
        ), reference_fingerprint(edited), *similarities


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "its own next")],
        [*EDGE_CASE_ROWS, (60, f"{make_prose(6, 5000)} " * 150 + make_prose(7, 2000))],
    ],
    ids=["no rows", "one row", "odd rows and megabytes"],
)
def test_fingerprints_match_reference(spark, rows):
    docs = documents(spark, rows).withColumns(
        {name: lit(name) for name in ("next", "edited", "n_chars", "range")}
    )
    assert to_multiset(compare_revisions(docs, expr(EDIT_EXPR))) == to_multiset(
        reference_comparisons(rows)
    )
