"""Jobs that validate, normalise and summarise precomputed ``feature_frames`` and ``signature_frames``.

A frame is valid if it contains exactly 13 finite values. Duplicate frames are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.vectors import array_to_columns
from clipwatch.kernels.linear import DECIMALS, NEGLIGIBLE_VARIANCE
from clipwatch.operators.frames import (
    LABELLED_SOURCE,
    SERIES,
    WIDTH,
    center_features,
    deduplicate_frames_with_counts,
    frame_blocks,
    frame_counts,
    vector_mean,
)
from clipwatch.operators.matching import project_frames
from clipwatch.operators.pca import (
    covariance_matrix,
    fit_pca,
    fit_table_pca,
    project_vectors,
    score_ranges,
)
from clipwatch.operators.signatures import (
    TemplateLibrary,
    fit_models,
    collect_sections,
    drop_zero_variance_axes,
)
from clipwatch.plans._shared import read_labelled_frames
from clipwatch.session import output_folder, pin
from clipwatch.sources.inputs import InputSource, read_input
from clipwatch.sources.tables import write_table, write_with_quarantine

_NUM_COMPONENTS = 2


def validate_feature_frames(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Count each series' valid, invalid and missing frames. Writes the deduplicated frames to ``frames``."""
    deduplicated_frames = deduplicate_frames_with_counts(
        read_input(spark, data, "feature_frames")
    )
    return frame_counts(
        write_with_quarantine(
            deduplicated_frames, f"{output_folder(spark, out)}/frames"
        )
    )


def feature_means(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each series' mean vector, which estimates the channel bias removed during matching."""
    means = vector_mean(read_input(spark, data, "feature_frames"))
    means_by_dim = means.selectExpr(
        "series_id", "n_frames", "posexplode(mean) AS (dim, mean)"
    )
    return means_by_dim.select("series_id", "dim", "n_frames", "mean")


def center_and_label_frames(spark: SparkSession, data: InputSource) -> DataFrame:
    """Mean-centre each series and signature, and label signature frames 1 and all others 0."""
    centred_frames = center_features(read_labelled_frames(spark, data), LABELLED_SOURCE)
    return centred_frames.select(
        *LABELLED_SOURCE, "frame_idx", *array_to_columns("features", WIDTH)
    )


def feature_covariance(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each series' population covariance matrix (divisor n), as one row per entry."""
    return covariance_matrix(
        frame_blocks(read_input(spark, data, "feature_frames")), SERIES
    )


def _fit_signature_models(spark: SparkSession, data: InputSource) -> DataFrame:
    return fit_models(
        collect_sections(read_input(spark, data, "signature_frames")), _NUM_COMPONENTS
    )


def fit_signature_axes(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Fit each signature's top two principal axes and return their loadings. Writes ``signature_models``."""
    fitted_models = _fit_signature_models(spark, data)
    models = fitted_models.selectExpr(
        "signature_id", "slice(axes, 1, n_components) AS axes", "eigenvalues"
    )
    return (
        write_table(models, f"{output_folder(spark, out)}/signature_models")
        .selectExpr("*", "posexplode(axes) AS (nth, axis)")
        .selectExpr("*", "posexplode(axis) AS (dim, loading)")
        .select(
            "signature_id",
            *to_aliased_columns(
                component="nth + 1",
                dim="dim",
                loading=f"round(loading, {DECIMALS})",
                eigenvalue=f"round(eigenvalues[nth], {DECIMALS})",
            ),
        )
    )


def series_principal_axes(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Return each series' eigenvalues and the range of its PCA scores along the top two principal axes.

    Writes the axes to ``series_models``.
    """
    blocks = pin(
        frame_blocks(read_input(spark, data, "feature_frames")).select(
            *SERIES, "start", "features", "mean"
        )
    )
    fitted_models = fit_pca(covariance_matrix(blocks, SERIES), SERIES, _NUM_COMPONENTS)
    models = write_table(fitted_models, f"{output_folder(spark, out)}/series_models")
    eigenvalues = (
        models.withColumn(
            "total", expr("aggregate(eigenvalues, 0D, (total, value) -> total + value)")
        )
        .selectExpr(*SERIES, "total", "posexplode(eigenvalues) AS (nth, variance)")
        .withColumn("component", expr("nth + 1"))
    )
    return eigenvalues.join(
        score_ranges(blocks, models, SERIES), [*SERIES, "component"], "left"
    ).select(
        *SERIES,
        "component",
        *to_aliased_columns(
            eigenvalue=f"round(variance, {DECIMALS})",
            explained=f"if(total > {NEGLIGIBLE_VARIANCE}, round(variance / total, {DECIMALS}), NULL)",
            score_range=f"round(score_range, {DECIMALS})",
        ),
    )


def project_features(spark: SparkSession, data: InputSource) -> DataFrame:
    """Project every centred frame onto each signature's top two principal axes."""
    library = TemplateLibrary(
        drop_zero_variance_axes(_fit_signature_models(spark, data)), fields=["axes"]
    )
    return project_frames(
        frame_blocks(read_input(spark, data, "feature_frames")), library
    )


def pca_reduce_vectors(
    spark: SparkSession, data: InputSource, out: str | None = None
) -> DataFrame:
    """Fit PCA on all ``embeddings``, of any dimensionality, and reduce each vector to two components.

    Writes the axes and all eigenvalues to ``vector_model``.
    """
    vectors, fitted_model = fit_table_pca(
        read_input(spark, data, "embeddings"), "embedding", _NUM_COMPONENTS
    )
    model = write_table(
        fitted_model, f"{output_folder(spark, out)}/vector_model"
    ).first()
    return project_vectors(
        vectors, "embedding", model.axes if model else [], _NUM_COMPONENTS
    )
