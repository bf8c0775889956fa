"""Jobs for tuning mission thresholds. All jobs read ``result_files`` and ``mission_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, percentile_approx

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.catalog import MISSION_RECORDING_KEY
from clipwatch.operators.hits import hit_history
from clipwatch.operators.thresholds import (
    best_thresholds,
    sigma_clip_scores,
    confusion_counts,
    with_verdicts,
)
from clipwatch.plans._shared import read_history, read_missions
from clipwatch.session import output_folder
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import write_table

_PERCENTILES = (50, 90, 95, 99)
_SUGGESTED_DEVIATIONS = 5


def threshold_sweep(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the alerts that each mission would have raised at 50 to 150 percent of its threshold."""

    def explode_cutoffs(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("percent", expr("explode(sequence(50, 150, 10))"))
        return exploded.withColumn("cutoff", expr("threshold * percent / 100"))

    missions = read_missions(spark, data)
    hits = missions.attach(
        hit_history(read_input(spark, data, "result_files"), missions), "threshold"
    )
    recording_counts = (
        explode_cutoffs(hits)
        .filter("score > cutoff")
        .groupBy(*MISSION_RECORDING_KEY, "percent")
        .count()
    )
    counts = recording_counts.groupBy("mission", "percent").agg(
        *to_aliased_columns(n_alerts="sum(count)", n_recordings="count(*)")
    )
    all_cutoffs = explode_cutoffs(missions.rows).select("mission", "percent", "cutoff")
    return all_cutoffs.join(counts, ["mission", "percent"], "left").fillna(0)


def approx_score_quantiles(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate upper percentiles of each mission's scores with a mergeable sketch, for comparison with its threshold."""
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in _PERCENTILES]
    )
    stats = (
        read_history(spark, data)
        .groupBy("mission")
        .agg(*to_aliased_columns(n_hits="count(*)"), quantiles.alias("score"))
    )
    stats_with_percentiles = stats.withColumn("percentile", lit(list(_PERCENTILES)))
    exploded = stats_with_percentiles.selectExpr(
        "mission", "n_hits", "inline(arrays_zip(percentile, score))"
    )
    return exploded.select("mission", "percentile", "n_hits", "score")


def background_thresholds(spark: SparkSession, data: InputSource) -> DataFrame:
    """Suggest a threshold without labels: the mean score plus five standard deviations, after sigma clipping plays."""
    background = sigma_clip_scores(read_history(spark, data))
    return background.withColumn(
        "suggested", expr(f"mean + {_SUGGESTED_DEVIATIONS} * deviation")
    )


def evaluate_thresholds(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure each mission's precision and recall against the reviewer labels in ``hit_reviews``."""
    hits = read_history(spark, data, "threshold")
    return confusion_counts(with_verdicts(hits, read_input(spark, data, "hit_reviews")))


def calibrate_thresholds(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Find the threshold that best fits the reviewer labels in ``hit_reviews``. Writes ``thresholds``."""
    labelled_hits = with_verdicts(
        read_history(spark, data), read_input(spark, data, "hit_reviews")
    )
    return write_table(
        best_thresholds(labelled_hits), f"{output_folder(spark, out)}/thresholds"
    )
