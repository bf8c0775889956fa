"""Quality-based document selection by importance resampling with hashed n-gram models (Xie et al., 2023).

One bag-of-n-grams model is fitted to documents labelled as good, and one to the whole corpus. A document's importance
weight is its likelihood ratio under the two models, tempered by its length. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    xxhash64,
)

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.llm.batches import (
    RaggedArray,
    iter_row_slices,
    split_batches,
    encode_utf8,
)
from clipwatch.llm.documents import DOCUMENT_KEY, join_decisions, key_columns
from clipwatch.llm.words import (
    PUNCTUATION_SPLIT_CLASSES,
    hash_words,
    mix64,
    split_words,
)
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import number_rows
from clipwatch.session import stage_to_parquet

# Additive smoothing for a bucket's target count and its expected count from the corpus, to damp rare buckets.
_PRIOR_COUNT = 8
# One in this many good documents is held out of the target model to estimate how unseen documents score.
_HOLDOUT_MODULUS = 4


class Selection(NamedTuple):
    """Resampling result. ``scores`` contains each row's ``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` flag.

    ``rejected`` contains the keys of the documents that were not selected.
    """

    scores: DataFrame
    rejected: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Filter the scored documents to those selected, preserving all columns. Scores are not recomputed."""
        return join_decisions(docs, self.rejected, "left_anti").select("row.*")


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    n_buckets: int = 1 << 14,
    max_labelled: int = 200_000,
    seed: int = 0,
    passage_words: float = 128,
) -> Selection:
    """Sample ``k`` documents that resemble those whose ``quality`` in ``labels`` is 1 rather than 0.

    ``k`` defaults to the number of documents at or above the weight threshold that best separates the held-out labels.
    At most ``max_labelled`` labelled documents are used, sampled by hash. The corpus model is fitted to all documents.
    The log ratio of a text of n words is divided by ``1 + n / passage_words``; pass infinity to disable this length
    normalization. Without it, long texts in languages with few labels rank below short low-quality texts.

    Null texts and texts with no words get a null weight and are never selected. Null labels are ignored, and documents
    with conflicting labels count as bad. Unless both classes are present, the default selects all weighted documents.
    Rows with the same id and text share a sampling key and are selected or rejected together, even if that exceeds
    ``k``. Long texts are not truncated, other columns are ignored, and empty input produces empty output.
    """
    roles = _assign_label_roles(labels, max_labelled)
    texts = roles.join(
        docs.select(*to_aliased_columns(doc_id="bigint(doc_id)"), "text"),
        ["doc_id"],
        "left",
        hot_keys=False,
    )
    log_weight = _log_weight(
        _fit_log_ratios(texts, n_buckets), n_buckets, passage_words
    )
    uniform = (
        shiftrightunsigned(xxhash64(col("doc_id").cast("long"), "text", lit(seed)), 12)
        + 0.5
    ) / 2.0**52
    gumbel_noise = -log(-log(uniform))

    weighted = texts.select(
        *key_columns(),
        "doc_id",
        "role",
        log_weight.alias("log_weight"),
        gumbel_noise.alias("noise"),
    )
    scores = stage_to_parquet(
        weighted.selectExpr(
            *DOCUMENT_KEY,
            "doc_id",
            "role",
            "log_weight",
            "log_weight + noise AS sampling_key",
        )
    )
    if k is None:
        k = scores.filter(col("log_weight") >= _find_decision_threshold(scores)).count()
    cutoff = _find_kth_largest(scores, "sampling_key", k)
    is_selected = coalesce(col("sampling_key") >= cutoff, lit(False))
    return Selection(
        scores.drop(*DOCUMENT_KEY, "role").withColumn("kept", is_selected),
        scores.filter(~is_selected).select(*DOCUMENT_KEY).distinct(),
    )


def _assign_label_roles(labels: DataFrame, max_labelled: int) -> Lookup:
    """Assign up to ``max_labelled`` documents a ``role``: 'target' (training), 'good' (held out) or 'bad'."""
    valid_labels = labels.select(
        *to_aliased_columns(doc_id="bigint(doc_id)", quality="int(quality)")
    ).dropna()
    sample_fraction = max_labelled / max(valid_labels.count(), 1)
    sampled = valid_labels.filter(
        shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 < sample_fraction
    )
    role_expr = f"CASE WHEN min(quality) < 1 THEN 'bad' WHEN hash(doc_id) % {_HOLDOUT_MODULUS} = 0 THEN 'good' ELSE 'target' END"
    return Lookup.of(
        sampled.groupBy("doc_id")
        .agg(*to_aliased_columns(role=role_expr))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labelled)
    )


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> RaggedArray:
    """Return two hash buckets per word of each text: one for the unigram and one for the bigram ending at that word.

    Hashing is case-sensitive, and a run of punctuation is a word. All bigrams of a repeated word share the last bucket.
    """
    words, offsets = split_words(texts, PUNCTUATION_SPLIT_CLASSES)
    hashes = hash_words(words)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[offsets[offsets < len(hashes)]] = 0
    bigram_buckets = (
        np.where(
            prev_hashes == hashes,
            n_buckets,
            mix64(3 * prev_hashes + hashes) % n_buckets,
        )
        + n_buckets
    )
    return RaggedArray(
        np.column_stack([hashes % n_buckets, bigram_buckets]).ravel().view(np.int64),
        2 * offsets,
    )


def _fit_log_ratios(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Fit both models in one pass and return each bucket's target-to-corpus log probability ratio."""
    n_features = 2 * n_buckets + 1

    def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus_counts, target_counts = np.zeros((2, n_features), np.int64)
        for batch in split_batches(batches, "text"):
            buckets = _hash_ngrams(batch["text"], n_buckets)
            target_mask = np.repeat(
                batch["is_target"].to_numpy(zero_copy_only=False), buckets.lengths
            )
            corpus_counts += np.bincount(buckets.values, minlength=n_features)
            target_counts += np.bincount(
                buckets.values[target_mask], minlength=n_features
            )
        yield pa.record_batch(
            {
                "bucket": np.flatnonzero(corpus_counts),
                "raw": corpus_counts[corpus_counts > 0],
                "target": target_counts[corpus_counts > 0],
            }
        )

    source = texts.select(
        encode_utf8("text").alias("text"),
        *to_aliased_columns(is_target="role <=> 'target'"),
    )
    counts = (
        source.mapInArrow(count_buckets, "bucket BIGINT, raw BIGINT, target BIGINT")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    buckets, corpus_counts, target_counts = (
        column.to_numpy() for column in counts.toArrow().columns
    )
    log_ratios = np.zeros(n_features)
    log_ratios[buckets] = np.log(
        (target_counts + _PRIOR_COUNT)
        / (
            corpus_counts * (target_counts.sum() / max(corpus_counts.sum(), 1))
            + _PRIOR_COUNT
        )
    )
    return log_ratios


def _log_weight(log_ratios: np.ndarray, n_buckets: int, passage_words: float) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        buckets = _hash_ngrams(texts, n_buckets)
        totals = np.bincount(buckets.owners, log_ratios[buckets.values], len(texts))
        return pa.array(
            totals / (1 + buckets.lengths / 2 / passage_words),
            mask=buckets.lengths == 0,
        )

    @arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_batch(texts[batch_slice])
                for batch_slice in iter_row_slices(RaggedArray.of_binary(texts).lengths)
            ]
        )

    return log_weight(encode_utf8("text"))


def _find_decision_threshold(scores: DataFrame) -> float:
    """Return the log weight threshold that minimizes classification error, midway between two labelled documents.

    Each labelled id counts once, using its minimum weight, so at most one row per label is collected to the driver.
    """
    holdout_by_doc = scores.filter(
        "role != 'target' AND log_weight IS NOT NULL"
    ).groupBy("doc_id")
    holdout_scores = holdout_by_doc.agg(
        *to_aliased_columns(
            log_weight="min(log_weight)", is_good="every(role = 'good')"
        )
    ).drop("doc_id")
    weights, is_good = (
        column.to_numpy()
        for column in holdout_scores.toArrow().sort_by("log_weight").columns
    )
    if not is_good.any():
        return -math.inf
    n_rejected = np.argmin(
        np.cumsum([0, *np.where(is_good, _HOLDOUT_MODULUS, -1)[:-1]])
    )
    return (
        float(weights[n_rejected - 1 : n_rejected + 1].mean())
        if n_rejected
        else -math.inf
    )


def _find_kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the ``k``-th largest value for any ``k``, without moving the top values to one partition or the driver."""
    if k <= 0:
        return math.inf
    # A unique row id breaks ties, so heavily duplicated values spread across range partitions instead of causing skew.
    values = df.filter(isnotnull(column)).select(
        column, monotonically_increasing_id().alias("row")
    )
    kth_rows = (
        number_rows(values, [], [desc(column), "row"], "place")
        .filter(f"place = {k - 1}")
        .collect()
    )
    return kth_rows[0][column] if kth_rows else -math.inf
