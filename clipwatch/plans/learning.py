"""Jobs that train models on reviewer verdicts and feature frames. Each job saves its model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators import classifiers
from clipwatch.operators.catalog import MISSION_RECORDING_KEY
from clipwatch.operators.clustering import assign_codes, fit_codebook
from clipwatch.operators.frames import LABELLED_SOURCE, frame_blocks
from clipwatch.operators.thresholds import with_verdicts
from clipwatch.plans._shared import read_history, read_labelled_frames
from clipwatch.session import output_folder, pin
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import create_small_dataframe, write_table


def hit_verdict_model(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Train a classifier on reviewed hits and predict the probability that each stored hit is a real play.

    Reads ``result_files``, ``mission_docs`` and ``hit_reviews``. Every fifth review is held out. Writes the model
    to ``verdict_model`` and its test-set mean squared error to ``verdict_model_quality``.
    """
    out = output_folder(spark, out)
    hits_with_verdicts = with_verdicts(
        read_history(spark, data, "threshold"),
        read_input(spark, data, "hit_reviews"),
        "left",
    )
    split_sql = f"nvl2(review_id, if(review_id % {classifiers.HOLDOUT_INTERVAL} = 0, 'test', 'train'), 'unreviewed')"
    hits = classifiers.with_hit_features(
        pin(hits_with_verdicts.withColumn("split", expr(split_sql)).drop("result_path"))
    )
    model = classifiers.fit_verdict_model(hits.filter("split = 'train'"))
    write_table(
        create_small_dataframe(spark, model.items(), "term STRING, weight DOUBLE"),
        f"{out}/verdict_model",
    )

    probability = classifiers.play_probability(model).alias("probability")
    predictions = hits.select(
        *MISSION_RECORDING_KEY,
        "minute",
        "split",
        *to_aliased_columns(verdict="is_play"),
        probability,
    )
    metric_aggs = to_aliased_columns(
        n_hits="count(*)", mean_squared_error="avg(pow(probability - int(verdict), 2))"
    )
    write_table(
        predictions.filter("split = 'test'").agg(*metric_aggs),
        f"{out}/verdict_model_quality",
    )
    return predictions


def signature_frame_classifier(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Train a classifier to distinguish clips from regular programme audio and score every frame, as a cheap prefilter.

    Reads ``feature_frames`` and ``signature_frames``. Every fifth frame is held out. Writes the model to
    ``frame_model``, its predictions to ``rated_frames`` and its test-set ROC AUC to ``frame_model_quality``.
    """
    out = output_folder(spark, out)
    blocks = pin(frame_blocks(read_labelled_frames(spark, data), LABELLED_SOURCE))
    model = classifiers.fit_frame_model(blocks)
    write_table(
        create_small_dataframe(spark, model, classifiers.GAUSSIAN_SCHEMA),
        f"{out}/frame_model",
    )
    predictions = write_table(
        classifiers.score_frames(blocks, model), f"{out}/rated_frames"
    )
    metrics = classifiers.area_under_roc(
        predictions.filter("split = 'test'"), ["split"], "likeness"
    )
    write_table(metrics, f"{out}/frame_model_quality")
    return predictions


def sound_codebook(
    spark: SparkSession, data: InputSource, out: str | None = None, n_clusters: int = 16
) -> DataFrame:
    """Cluster all frames into a small vector quantisation codebook for indexing and profiling programme audio.

    Reads ``feature_frames``; writes the clusters to ``codebook`` and each frame's code to ``frame_codes``.
    """
    out = output_folder(spark, out)
    blocks = pin(
        frame_blocks(read_input(spark, data, "feature_frames"), with_mean=False)
    )
    centroids, codebook = fit_codebook(blocks, n_clusters)
    write_table(assign_codes(blocks, centroids), f"{out}/frame_codes")
    return write_table(codebook, f"{out}/codebook")
