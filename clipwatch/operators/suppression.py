"""Greedy non-maximum suppression along series of any length."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.session import checkpoint_with_metrics

_MARGIN_SPANS = 4


def _decide(
    span: int, start: int, width: int, lags: np.ndarray, scores: np.ndarray
) -> Iterator[ColumnBatch]:
    """Run greedy suppression on the sorted lags of a bucket and its margins, and yield those retained in the bucket."""
    margin = _MARGIN_SPANS * span
    window_starts = lags.searchsorted(lags - span, side="right")
    window_ends = lags.searchsorted(lags + span)
    is_suppressed = np.zeros(len(lags), dtype=bool)
    # Candidates near the outer edges may be suppressed from beyond the margin. That uncertainty propagates
    # to their lower-scoring neighbours.
    is_uncertain = (lags < start - margin + span) | (
        lags >= start + width + margin - span
    )
    retained_indices, is_final = [], []
    for idx in np.argsort(-scores, kind="stable"):
        if is_suppressed[idx]:
            continue
        if start <= lags[idx] < start + width:
            retained_indices.append(idx)
            is_final.append(not is_uncertain[idx])
        target_mask = is_uncertain if is_uncertain[idx] else is_suppressed
        target_mask[window_starts[idx] : window_ends[idx]] = True
    yield {
        "lag": lags[retained_indices],
        "score": scores[retained_indices],
        "settled": np.array(is_final, dtype=bool),
    }


def suppress_non_maxima(
    candidates: DataFrame, keys: Sequence[str], spans_per_bucket: int = 256
) -> DataFrame:
    """Accept each group's candidates by descending ``score``, unless an accepted ``lag`` is less than ``span`` away.

    Ties go to the lowest lag. Lags are split into buckets of ``spans_per_bucket`` spans that are processed in
    parallel. A bucket drops only candidates that are definitely suppressed, so the result is exact. In the rare case
    that a decision depends on a chain of candidates beyond the margin, another iteration runs on those remaining.
    """
    width = f"({spans_per_bucket} * span)"
    first_bucket_start = (
        f"{floor_div(f'lag - {_MARGIN_SPANS} * span', width)} * {width}"
    )
    bucket_starts = expr(
        f"explode(sequence({first_bucket_start}, lag + {_MARGIN_SPANS} * span, {width}))"
    )
    while True:
        buckets = (
            candidates.withColumn("start", bucket_starts)
            .groupBy(*keys, "span", "start")
            .agg(
                *to_aliased_columns(
                    rivals="sort_array(collect_list(struct(lag, score)))"
                )
            )
            .selectExpr("*", f"{width} AS width", "rivals.lag", "rivals.score")
        )
        retained = map_rows(
            buckets,
            _decide,
            "lag BIGINT, score DOUBLE, settled BOOLEAN",
            keep=[*keys, "span"],
            inputs=["span", "start", "width", "lag", "score"],
        )
        candidates, metrics = checkpoint_with_metrics(
            retained, n_open="count_if(NOT settled)"
        )
        if not metrics["n_open"]:
            return candidates.drop("settled")
