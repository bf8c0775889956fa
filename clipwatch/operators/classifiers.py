"""Classifiers that predict whether a hit is a real play and whether a frame belongs to a signature clip."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.kernels.linear import DECIMALS, round_half_up
from clipwatch.operators.frames import LABELLED_SOURCE, WIDTH
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import running_totals
from clipwatch.operators.pca import MOMENTS_SCHEMA, merge_moments, compute_moments
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.session import checkpoint_with_metrics

HOLDOUT_INTERVAL = 5

# Verdict model features: whether a hit exceeds the threshold, its margin, and its z-score within its mission.
# Values are coarsely quantised, so any number of hits aggregates to a few thousand weighted examples.
_HIT_FEATURES = {
    "alerts": "double(score > threshold)",
    "margin": "round(10 * tanh(coalesce(try_divide(score - threshold, deviation), 0) / 2)) / 10",
    "prominence": "round(20 * tanh(coalesce(try_divide(score - mean, deviation), 0) / 4)) / 20",
}
_REGULARISATION = 1e-3
_RIDGE = 1e-3


def with_hit_features(hits_df: DataFrame) -> DataFrame:
    """Add the verdict model's features to hits that have a ``threshold``. The input is scanned twice."""
    # Cast to single precision to drop the low-order bits, which depend on summation order.
    score_aggregates = to_aliased_columns(
        mean="float(avg(score))", deviation="float(stddev_pop(score))"
    )
    mission_stats = Lookup.of(hits_df.groupBy("mission").agg(*score_aggregates))
    features = {name: expr(f"nanvl({sql}, 0)") for name, sql in _HIT_FEATURES.items()}
    return (
        mission_stats.join(hits_df, ["mission"])
        .withColumns(features)
        .drop("mean", "deviation")
    )


def fit_verdict_model(labelled_df: DataFrame) -> dict[str, float]:
    """Fit a logistic regression of ``is_play`` on the hit features, and return its weights and ``intercept``.

    If either class is missing, return an intercept-only model of the smoothed play rate (0.5 if there are no hits).
    """
    counts_df = labelled_df.groupBy(
        *_HIT_FEATURES, col("is_play").cast("double").alias("label")
    ).count()
    training_df, class_counts = checkpoint_with_metrics(
        counts_df.repartition(1).sortWithinPartitions(*counts_df.columns),
        plays="coalesce(sum(count * label), 0)",
        others="coalesce(sum(count * (1 - label)), 0)",
    )
    if not class_counts["plays"] or not class_counts["others"]:
        return {
            "intercept": float(
                np.log((class_counts["plays"] + 0.01) / (class_counts["others"] + 0.01))
            )
        }
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, tol=1e-4
    )
    model = estimator.fit(
        training_df.withColumn("features", array_to_vector(array(*_HIT_FEATURES)))
    )
    return {
        "intercept": model.intercept,
        **dict(zip(_HIT_FEATURES, model.coefficients.toArray().tolist())),
    }


def play_probability(model: dict[str, float]) -> Column:
    terms = [
        col(name) * weight for name, weight in model.items() if name != "intercept"
    ]
    return F.round(1 / (1 + exp(-sum(terms, lit(model["intercept"])))), DECIMALS)


class Gaussian(NamedTuple):
    """The distribution of one label's frames. ``whitening`` transforms mean-centred frames to unit variance."""

    label: int
    mean: list[float]
    whitening: list[list[float]]
    log_scale: float

    def log_density(self, frames: np.ndarray) -> np.ndarray:
        whitened = np.einsum(
            "ij,jk->ik", frames - np.array(self.mean), np.array(self.whitening)
        )
        return self.log_scale - 0.5 * np.einsum("ij,ij->i", whitened, whitened)


GAUSSIAN_SCHEMA = (
    "label INT, mean ARRAY<DOUBLE>, whitening ARRAY<ARRAY<DOUBLE>>, log_scale DOUBLE"
)


def fit_frame_model(blocks_df: DataFrame) -> list[Gaussian]:
    """Fit a Gaussian to each label's centred training frames, in one pass over labelled blocks.

    After centring, both classes have near-zero means and differ only in covariance, so a linear model cannot
    separate them. Fitting each class separately also handles the class imbalance, as signature frames are rare.
    """

    def compute_training_moments(
        frame_idx: np.ndarray, features: np.ndarray, mean: np.ndarray
    ) -> Iterator[ColumnBatch]:
        is_training = frame_idx % HOLDOUT_INTERVAL != 0
        if is_training.any():
            yield compute_moments(features.reshape(-1, WIDTH)[is_training] - mean)

    partial_moments_df = map_rows(
        blocks_df,
        compute_training_moments,
        MOMENTS_SCHEMA,
        keep=["label"],
        inputs=["frame_idx", "features", "mean"],
    )
    moments = np.reshape(
        sorted(merge_moments(partial_moments_df, ["label"]).collect()),
        (-1, WIDTH, WIDTH, 5),
    )
    model = []
    for label, _, _, mean, covariance in np.moveaxis(round_half_up(moments), -1, 1):
        variances, eigenvectors = np.linalg.eigh(covariance)
        variances = variances.clip(0) + _RIDGE * (variances.mean() + _RIDGE)
        whitening = eigenvectors / np.sqrt(variances)
        log_scale = -0.5 * np.log(variances).sum()
        model.append(
            Gaussian(
                int(label[0, 0]),
                mean[:, 0].tolist(),
                whitening.tolist(),
                float(log_scale),
            )
        )
    return model


def score_frames(blocks_df: DataFrame, model: list[Gaussian]) -> DataFrame:
    """Return each frame's train/test ``split`` and signature ``likeness`` score, which is 0.5 if a class is missing."""

    def score_block(
        frame_idx: np.ndarray, features: np.ndarray, mean: np.ndarray
    ) -> Iterator[ColumnBatch]:
        order = frame_idx.argsort()
        frames = features.reshape(-1, WIDTH)[order] - mean
        log_likelihood_ratio = np.zeros(len(frames))
        if len(model) == 2:
            log_likelihood_ratio = model[1].log_density(frames) - model[0].log_density(
                frames
            )
        # Arctan saturates more slowly than the logistic function, so extreme ratios stay distinct after rounding.
        yield {
            "frame_idx": frame_idx[order],
            "likeness": round_half_up(
                0.5 + np.arctan(log_likelihood_ratio / 2) / np.pi
            ),
        }

    schema = "frame_idx BIGINT, likeness DOUBLE"
    scored_df = map_rows(
        blocks_df,
        score_block,
        schema,
        keep=LABELLED_SOURCE,
        inputs=["frame_idx", "features", "mean"],
    )
    split_sql = f"if(frame_idx % {HOLDOUT_INTERVAL} = 0, 'test', 'train') AS split"
    return scored_df.selectExpr(*LABELLED_SOURCE, "frame_idx", split_sql, "likeness")


def area_under_roc(
    scored_df: DataFrame, group_keys: list[str], score_column: str
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a row with ``label`` 1 outscores one with 0, ties counting half."""
    counts_df = scored_df.groupBy(*group_keys, score_column).agg(
        *to_aliased_columns(ones="count_if(label = 1)", zeros="count_if(label = 0)")
    )
    cumulative_df = running_totals(
        counts_df, group_keys, [score_column], zeros_so_far="zeros"
    )
    return cumulative_df.groupBy(*group_keys).agg(
        *to_aliased_columns(
            n_positive="sum(ones)",
            n_negative="sum(zeros)",
            area_under_roc="try_divide(sum(ones * (zeros_so_far - zeros / 2)), double(sum(ones)) * sum(zeros))",
        )
    )
