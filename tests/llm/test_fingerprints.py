import numpy as np
import pytest

from clipwatch.llm.fingerprints import MinHasher, fingerprint_documents
from clipwatch.llm.queries import document_fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, make_prose, read_parquet_rows


def jaccard(*texts):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(spark, pairs, hasher=MinHasher()):
    fingerprints_df = spark.createDataFrame(pairs, "a STRING, b STRING").withColumns(
        {name: hasher.fingerprint(name) for name in "ab"}
    )
    return np.array(
        [
            row[0]
            for row in fingerprints_df.select(hasher.similarity("a", "b")).collect()
        ]
    )


@pytest.mark.parametrize("hasher", [MinHasher(), MinHasher(n_bins=1024, bits=1)])
@pytest.mark.parametrize("n_words", [12, 80, 2000])
def test_estimates_are_accurate_and_unbiased_regardless_of_bin_occupancy(
    spark, hasher, n_words
):
    edited_texts = [
        f"{make_prose(n, n_words * (6 + n % 4) // 10)} {make_prose(n + 999, n_words // 4)}"
        for n in range(200)
    ]
    pairs = [(make_prose(n, n_words), text) for n, text in enumerate(edited_texts)]
    errors = estimate_similarities(spark, pairs, hasher) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_unrelated_short_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, [(f"left{n}", f"right{n}" if n else None) for n in range(300)]
        ).max()
        < 0.1
    )


def test_similarity_ignores_case_and_whitespace(spark):
    assert estimate_similarities(
        spark, [(None, " \n"), ("", ""), ("A b  c d e f", "a b\tc d e f ")]
    ).tolist() == [1, 1, 1]


def test_edge_case_fingerprints_are_independent_of_partitioning(odd_docs):
    fingerprints = to_multiset(fingerprint_documents(odd_docs))
    assert fingerprints.total() == len(EDGE_CASE_ROWS) and {
        len(fingerprint) for _, fingerprint in fingerprints
    } == {16}
    assert fingerprints == to_multiset(fingerprint_documents(odd_docs.repartition(7)))


def test_empty_input(no_docs):
    assert fingerprint_documents(no_docs).collect() == []


def test_job_assigns_same_fingerprint_to_duplicate_texts(spark, sample_data):
    texts_by_id = dict(read_parquet_rows(sample_data))
    pairs = {
        (texts_by_id[doc_id], fingerprint)
        for doc_id, fingerprint in to_multiset(
            document_fingerprints(spark, sample_data)
        )
    }
    assert len(pairs) == len(set(texts_by_id.values()))
