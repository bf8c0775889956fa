import math
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from clipwatch.llm.quality import _find_decision_threshold, resample_by_quality
from clipwatch.llm.queries import quality_scores, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    splitmix64_finalize,
    read_parquet_rows,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, quality INT")


def reference_features(text, n_buckets):
    words = re.findall(
        rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff \t-\r]+", (text or "").encode()
    )
    hashes = [xxh64_intdigest(word, 42) for word in words]
    bigrams = [
        "twice" if prev == curr else splitmix64_finalize(3 * prev + curr) % n_buckets
        for prev, curr in zip([0, *hashes], hashes)
    ]
    return Counter(
        [*(("word", word_hash % n_buckets) for word_hash in hashes), *bigrams]
    )


@pytest.mark.parametrize("passage_words", [128, math.inf])
def test_log_weights_match_reference_across_document_lengths(spark, passage_words):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n_words, make_prose(n_words, n_words))
            for n_words in range(1, 300, 7)
        ),
    ]
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(100, 300)])
    target_ids = {
        doc_id for doc_id, _ in labels.filter("hash(doc_id) % 4 != 0").collect()
    }
    features = [(doc_id, reference_features(text, 64)) for doc_id, text in rows]
    raw_counts = sum((counts for _, counts in features), Counter())
    target_counts = sum(
        (counts for doc_id, counts in features if doc_id in target_ids), Counter()
    )
    ratios = {
        bucket: (target_counts[bucket] + 8)
        / (raw_counts[bucket] * target_counts.total() / raw_counts.total() + 8)
        for bucket in raw_counts
    }
    expected = [
        sum(n * math.log(ratios[bucket]) for bucket, n in counts.items())
        / (1 + counts.total() / 2 / passage_words)
        for _, counts in features
        if counts
    ]
    scores = resample_by_quality(
        documents(spark, rows), labels, n_buckets=64, passage_words=passage_words
    ).scores
    assert sorted(
        row[0] for row in scores.select("log_weight").dropna().collect()
    ) == pytest.approx(sorted(expected))


def test_held_out_accuracy(spark, sample_data):
    docs, labels = (
        read_table(spark, sample_data, name) for name in ("documents", "labels")
    )
    kept_by_id = dict(
        resample_by_quality(docs, labels.filter("doc_id % 2 = 0"))
        .scores.select("doc_id", "kept")
        .collect()
    )
    held_out = [
        row
        for row in read_parquet_rows(sample_data, "labels", ("doc_id", "quality"))
        if row[0] % 2
    ]
    negatives, positives = (
        [kept_by_id[doc_id] for doc_id, quality in held_out if quality == label]
        for label in (0, 1)
    )
    assert sum(positives) >= 0.99 * len(positives) and sum(negatives) <= 0.15 * len(
        negatives
    )


def test_scores_and_filter_select_top_k_by_sampling_key(spark):
    # Synthetic low-quality text: prose with symbols after every word.
    rows = [
        (
            doc_id,
            make_prose(doc_id, 50).replace(" ", "### " if doc_id % 3 == 0 else " "),
        )
        for doc_id in range(300)
    ]
    docs = documents(spark, rows)
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]
    )
    selection = resample_by_quality(docs, labels, k=70, max_labelled=100)
    scores = sorted(selection.scores.collect(), key=lambda row: -row.sampling_key)
    assert [row.kept for row in scores] == [True] * 70 + [False] * 230
    assert all(row.doc_id % 3 for row in scores[:200])
    assert to_multiset(selection.apply(docs).select("doc_id")) == to_multiset(
        row[:1] for row in scores[:70]
    )


def test_threshold_counts_duplicate_mislabelled_rows_once(spark):
    rows = [
        (0, "bad", -4.0),
        (1, "good", 1.0),
        (2, "good", 2.0),
        (3, "good", 3.0),
        *[(4, "bad", 2.5)] * 1000,
    ]
    assert (
        _find_decision_threshold(
            spark.createDataFrame(rows, "doc_id BIGINT, role STRING, log_weight DOUBLE")
        )
        == -1.5
    )


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    docs = documents(
        spark, [(doc_id, "rare" if doc_id % 2 else "usual") for doc_id in range(20_000)]
    )
    labels = make_labels_df(
        spark,
        [(doc_id, 1) for doc_id in range(4000) if doc_id % 2 == 0 or doc_id % 4 == 1],
    )
    scores = resample_by_quality(docs, labels, k=1000).scores
    (low, n_low), (high, n_high) = sorted(
        scores.filter("kept").groupBy("log_weight").count().collect()
    )
    assert high - low == pytest.approx(2 * math.log(2), abs=0.15)
    assert n_high / n_low == pytest.approx(math.exp(high - low), rel=0.2)


@pytest.mark.parametrize(
    "labels", [[], [(40, None), (None, 0), (41, 1), (41, 0), (999, 1)]]
)
def test_only_blank_rows_are_dropped_when_a_label_class_is_missing(
    spark, odd_docs, labels
):
    selection = resample_by_quality(odd_docs, make_labels_df(spark, labels))
    expected = [(doc_id, bool((text or "").strip())) for doc_id, text in EDGE_CASE_ROWS]
    assert to_multiset(selection.scores.select("doc_id", "kept")) == to_multiset(
        expected
    )
    assert to_multiset(selection.apply(odd_docs).select("doc_id")) == to_multiset(
        (doc_id,) for doc_id, is_kept in expected if is_kept
    )


def test_empty_input(spark, no_docs):
    assert (
        resample_by_quality(
            no_docs, make_labels_df(spark, [(1, 1)]), k=5
        ).scores.collect()
        == []
    )


def test_job_keeps_high_quality_documents(spark, sample_data):
    kept_by_id = dict(
        quality_scores(spark, sample_data).select("doc_id", "kept").collect()
    )
    labels = read_parquet_rows(sample_data, "labels", ("doc_id", "quality"))
    assert len(kept_by_id) == len(read_parquet_rows(sample_data))
    assert sum(
        kept_by_id[doc_id] == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
