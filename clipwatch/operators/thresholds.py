"""Evaluate and tune each mission's alert score threshold."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.joins import Lookup, estimate_size_sql
from clipwatch.operators.ordering import first_row, running_totals
from clipwatch.session import pin, checkpoint_with_metrics

_CLIP_DEVIATIONS = 3
_CLIP_TOLERANCE = 1e-6


def with_verdicts(hits: DataFrame, reviews: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``is_play`` and ``review_id`` from each hit's latest review with a non-null verdict."""
    valid_reviews = reviews.filter(
        "is_play IS NOT NULL AND minute_bin IS NOT NULL"
    ).withColumnRenamed("minute_bin", "minute")
    latest_reviews = first_row(
        valid_reviews, ["result_path", "minute"], "reviewed_at DESC, review_id DESC"
    )
    return hits.join(latest_reviews.drop("reviewed_at"), ["result_path", "minute"], how)


def confusion_counts(reviewed_hits: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall at each mission's ``threshold``."""
    counts = reviewed_hits.groupBy("mission", "threshold").agg(
        *to_aliased_columns(
            tp="count_if(score > threshold AND is_play)",
            fp="count_if(score > threshold AND NOT is_play)",
            fn="count_if(score <= threshold AND is_play)",
            tn="count_if(score <= threshold AND NOT is_play)",
        )
    )
    return counts.select(
        "*",
        *to_aliased_columns(
            precision="try_divide(tp, tp + fp)", recall="try_divide(tp, tp + fn)"
        ),
    )


def best_thresholds(reviewed_hits: DataFrame) -> DataFrame:
    """Choose the threshold with the highest F1 for each mission that has a confirmed play.

    Each reviewed score is evaluated as an inclusive cutoff. The threshold is the midpoint between the best
    cutoff and the next lower score.
    """
    counts = pin(
        reviewed_hits.groupBy("mission", "score").agg(
            *to_aliased_columns(plays="count_if(is_play)", n="count(*)")
        )
    )
    cutoffs = running_totals(
        counts, ["mission"], [desc("score")], tp="plays", called="n"
    ).filter("tp_total > 0")
    cutoff_metrics = cutoffs.select(
        "mission",
        *to_aliased_columns(
            n_reviewed="called_total",
            cut="score",
            f1="2 * tp / (called + tp_total)",
            tp="tp",
            fp="called - tp",
            fn="tp_total - tp",
        ),
    )
    best_cutoffs = Lookup.of(
        first_row(cutoff_metrics, ["mission"], "f1 DESC, cut DESC")
    )
    threshold_sql = (
        "coalesce((cut + max(score) FILTER (WHERE score < cut)) / 2, cut - 1)"
    )
    thresholds = (
        best_cutoffs.join(counts, ["mission"])
        .groupBy(*cutoff_metrics.columns)
        .agg(*to_aliased_columns(threshold=threshold_sql))
    )
    return thresholds.select(
        "mission", "n_reviewed", "threshold", "f1", "tp", "fp", "fn"
    )


def sigma_clip_scores(hits: DataFrame) -> DataFrame:
    """Estimate each mission's background score statistics by iterative sigma clipping.

    Scores more than three standard deviations above the mean are dropped until no outliers remain.
    Each iteration is one distributed aggregation over the missions that have not converged.
    """
    scores = pin(hits.select("mission", "score"))
    active_scores = scores.withColumn("n_hits", lit(None).cast("bigint"))
    converged_stats = []
    for n_rounds in count():
        stats = active_scores.groupBy("mission").agg(
            *to_aliased_columns(
                n_hits="coalesce(max(n_hits), count(*))",
                n_background="count(*)",
                mean="avg(score)",
                deviation="stddev_pop(score)",
                highest="max(score)",
            )
        )
        stats = stats.withColumn(
            "cut", expr(f"mean + {_CLIP_DEVIATIONS} * deviation + {_CLIP_TOLERANCE}")
        )
        stats, metrics = checkpoint_with_metrics(
            stats,
            n_bytes=estimate_size_sql(stats.columns),
            goes_on="any(highest > cut)",
        )
        output_columns = [
            "mission",
            "n_hits",
            f"{n_rounds} AS n_rounds",
            "n_background",
            "mean",
            "deviation",
        ]
        converged_stats.append(
            stats.filter("highest <= cut").selectExpr(*output_columns)
        )
        if not metrics["goes_on"]:
            return reduce(DataFrame.union, converged_stats)
        cutoffs = Lookup(
            stats.filter("highest > cut").select("mission", "n_hits", "cut"),
            metrics["n_bytes"],
        )
        active_scores = cutoffs.join(scores, ["mission"]).filter("score <= cut")
