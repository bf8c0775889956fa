"""K-means clustering on blocks of frames, with results that are independent of partitioning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.vectors import array_to_columns, aggregate_elementwise
from clipwatch.kernels.linear import DECIMALS, round_half_up
from clipwatch.operators.frames import SERIES, WIDTH
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.sources.tables import create_small_dataframe

_CONVERGENCE_TOLERANCE = 0.005
_STEP_DECIMALS = 9
_CLUSTER_SCHEMA = "code INT, n_frames BIGINT, squared_error DOUBLE"


def _find_nearest_centroids(
    frames: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each frame's nearest centroid index and squared distance. Ties go to the lowest index."""
    distances = np.array(
        [
            np.einsum("ij,ij->i", frames - centroid, frames - centroid)
            for centroid in centroids
        ]
    )
    return distances.argmin(axis=0), distances.min(axis=0)


def _init_centroids(blocks_df: DataFrame, count: int) -> np.ndarray:
    """Sample ``count`` frames by hash as initial centroids. Duplicates are dropped and replaced in later iterations."""
    frames_df = blocks_df.selectExpr(
        *SERIES, "features", "posexplode(frame_idx) AS (row, frame_idx)"
    ).select(
        xxhash64(*SERIES, "frame_idx").alias("draw"),
        *to_aliased_columns(frame=f"slice(features, row * {WIDTH} + 1, {WIDTH})"),
    )
    sampled_frames = [
        row.frame for row in frames_df.orderBy("draw").limit(count).collect()
    ]
    return np.unique(np.reshape(sampled_frames, (-1, WIDTH)), axis=0)


def _summarise_clusters(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign frames to their nearest centroid and aggregate statistics for each non-empty cluster."""

    def summarise_block(features: np.ndarray) -> Iterator[ColumnBatch]:
        frames = features.reshape(-1, WIDTH)
        codes, distances = _find_nearest_centroids(frames, centroids)
        for code in np.unique(codes).tolist():
            members = frames[codes == code]
            squared_errors = distances[codes == code]
            yield {
                "code": code,
                "n_frames": len(members),
                "squared_error": squared_errors.sum(),
                "pull": (members - centroids[code]).sum(axis=0),
                "reach": squared_errors.max(),
                "outlier": max(
                    members[squared_errors == squared_errors.max()].tolist()
                ),
            }

    schema = (
        f"{_CLUSTER_SCHEMA}, pull ARRAY<DOUBLE>, reach DOUBLE, outlier ARRAY<DOUBLE>"
    )
    partial_stats_df = map_rows(
        blocks_df, summarise_block, schema, keep=[], inputs=["features"]
    )
    return partial_stats_df.groupBy("code").agg(
        *to_aliased_columns(
            n_frames="sum(n_frames)",
            squared_error="sum(squared_error)",
            farthest="max(struct(reach, outlier))",
        ),
        aggregate_elementwise("sum", "pull", WIDTH).alias("pull"),
    )


def fit_codebook(blocks_df: DataFrame, count: int) -> tuple[np.ndarray, DataFrame]:
    """Fit ``count`` centroids, or one per distinct frame if there are fewer. Each iteration scans all of ``blocks_df``.

    Return the centroids and a DataFrame of each one's ``code``, ``n_frames``, ``squared_error`` and coordinates.
    Fitting stops when no cluster is empty and another iteration would reduce the squared error by at most 0.5%.
    """
    centroids = _init_centroids(blocks_df, count)
    while True:
        clusters = sorted(_summarise_clusters(blocks_df, centroids).collect())
        sizes = np.array([cluster.n_frames for cluster in clusters])
        residual_sums = np.reshape([cluster.pull for cluster in clusters], (-1, WIDTH))
        centroid_shifts = round_half_up(residual_sums / sizes[:, None], _STEP_DECIMALS)
        farthest_frames = sorted(
            (cluster.farthest for cluster in clusters if cluster.farthest.reach > 0),
            reverse=True,
        )
        new_centroids = [
            frame.outlier for frame in farthest_frames[: count - len(clusters)]
        ]
        error_reduction = sizes @ (centroid_shifts**2).sum(axis=1)
        is_improving = error_reduction > _CONVERGENCE_TOLERANCE * sum(
            cluster.squared_error for cluster in clusters
        )
        if len(clusters) == len(centroids) and not new_centroids and not is_improving:
            break
        centroids = np.vstack(
            [
                centroids[[cluster.code for cluster in clusters]] + centroid_shifts,
                *new_centroids,
            ]
        )
    rows = [
        (cluster.code, cluster.n_frames, cluster.squared_error, centroids[cluster.code])
        for cluster in clusters
    ]
    codebook_df = create_small_dataframe(
        blocks_df.sparkSession, rows, f"{_CLUSTER_SCHEMA}, centre ARRAY<DOUBLE>"
    )
    rounded_error = F.round("squared_error", DECIMALS).alias("squared_error")
    return centroids, codebook_df.select(
        "code", "n_frames", rounded_error, *array_to_columns("centre", WIDTH)
    )


def assign_codes(blocks_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each frame the ``code`` of its nearest centroid."""

    def assign_block_codes(
        frame_idx: np.ndarray, features: np.ndarray
    ) -> Iterator[ColumnBatch]:
        order = frame_idx.argsort()
        yield {
            "frame_idx": frame_idx[order],
            "code": _find_nearest_centroids(features.reshape(-1, WIDTH), centroids)[0][
                order
            ],
        }

    return map_rows(
        blocks_df,
        assign_block_codes,
        "frame_idx BIGINT, code INT",
        keep=SERIES,
        inputs=["frame_idx", "features"],
    )
