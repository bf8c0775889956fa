"""Covariance and principal component analysis, per group or for a whole table.

Tasks pre-aggregate their vectors into sums and products, which Spark merges per matrix entry. Each small
matrix is then decomposed in a task, so any number of groups can be fitted in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, size

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.functions.vectors import is_finite
from clipwatch.kernels.linear import NEGLIGIBLE_VARIANCE, principal_axes, round_half_up
from clipwatch.operators.joins import Lookup
from clipwatch.operators.rows import ColumnBatch, map_rows

MOMENTS_SCHEMA = "n BIGINT, sums ARRAY<DOUBLE>, products ARRAY<DOUBLE>"


def compute_moments(vectors: np.ndarray) -> ColumnBatch:
    """Return the count, sums and cross-products of row vectors. Roughly centre them first, or the covariance loses precision."""
    return {
        "n": len(vectors),
        "sums": vectors.sum(axis=0),
        "products": (vectors.T @ vectors).ravel(),
    }


def merge_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``compute_moments`` output into a population ``covariance`` (divisor n) per ``dim_i`` and ``dim_j``.

    ``mean`` is the mean of dimension ``dim_i``.
    """
    entries = partial_moments.selectExpr(
        *keys, "n", "sums", "posexplode(products) AS (entry, product)"
    ).withColumns(
        {
            "dim_i": expr("int(entry div size(sums))"),
            "dim_j": expr("entry % size(sums)"),
        }
    )
    covariance_expr = "sum(product) / sum(n) - (sum(sums[dim_i]) / sum(n)) * (sum(sums[dim_j]) / sum(n))"
    return entries.groupBy(*keys, "dim_i", "dim_j").agg(
        *to_aliased_columns(
            mean="sum(sums[dim_i]) / sum(n)",
            covariance=f"if(dim_i = dim_j, greatest({covariance_expr}, 0), {covariance_expr})",
        )
    )


def covariance_matrix(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the covariance matrix entries of each series. The blocks must not overlap."""

    def compute_block_moments(
        features: np.ndarray, mean: np.ndarray
    ) -> Iterator[ColumnBatch]:
        yield compute_moments(features.reshape(-1, len(mean)) - mean)

    partial_moments = map_rows(
        blocks,
        compute_block_moments,
        MOMENTS_SCHEMA,
        keep=keys,
        inputs=["features", "mean"],
    )
    return merge_moments(partial_moments, keys).drop("mean")


def fit_pca(covariances: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return each group's ``eigenvalues`` in descending order and up to ``count`` ``axes`` with non-negligible variance."""

    def decompose(entries: np.ndarray, n_dims: int) -> Iterator[ColumnBatch]:
        eigenvalues, axes = principal_axes(entries.reshape(n_dims, n_dims), count)
        yield {
            "eigenvalues": eigenvalues,
            "axes": axes[eigenvalues[:count] > NEGLIGIBLE_VARIANCE].tolist(),
        }

    matrices = covariances.groupBy(*keys).agg(
        *to_aliased_columns(
            entries="sort_array(collect_list(struct(dim_i, dim_j, covariance))).covariance",
            width="max(dim_i) + 1",
        )
    )
    schema = "eigenvalues ARRAY<DOUBLE>, axes ARRAY<ARRAY<DOUBLE>>"
    return map_rows(
        matrices.filter("width > 0"),
        decompose,
        schema,
        keep=keys,
        inputs=["entries", "width"],
    )


def score_ranges(
    blocks: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``score_range`` (max - min) of each series' frames projected onto each ``component`` of its own model."""

    def compute_score_bounds(
        features: np.ndarray, axes: pa.ListArray
    ) -> Iterator[ColumnBatch]:
        axes_matrix = np.array(axes.to_pylist())
        scores = features.reshape(-1, axes_matrix.shape[1]) @ axes_matrix.T
        yield {
            "component": np.arange(1, len(axes) + 1),
            "low": scores.min(axis=0),
            "high": scores.max(axis=0),
        }

    joined = Lookup.of(models.filter("size(axes) > 0").select(*keys, "axes")).join(
        blocks, keys
    )
    bounds = map_rows(
        joined,
        compute_score_bounds,
        "component INT, low DOUBLE, high DOUBLE",
        keep=keys,
        inputs=["features", "axes"],
    )
    return bounds.groupBy(*keys, "component").agg(
        *to_aliased_columns(score_range="max(high) - min(low)")
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def fit_table_pca(
    df: DataFrame, vector_column: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Fit one PCA model to the finite vectors of the most common length, without shuffling them.

    Return the training rows and the model, which is empty if there are no such rows.
    """
    finite_df = df.filter(is_finite(vector_column))
    width_counts = finite_df.groupBy(size(vector_column).alias("width")).agg(
        *to_aliased_columns(
            n="count(*)", typical=f"min_by({vector_column}, xxhash64({vector_column}))"
        )
    )
    most_common = width_counts.orderBy(desc("n"), "width").first()
    training_df = finite_df.filter(
        size(vector_column) == (most_common.width if most_common else 0)
    )
    origin = np.array(most_common.typical if most_common else [])

    def compute_partition_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            batch_moments = compute_moments(_to_matrix(batch[vector_column]) - origin)
            totals = (
                batch_moments
                if totals is None
                else {
                    name: totals[name] + batch_moments[name] for name in batch_moments
                }
            )
        if totals:
            yield pa.RecordBatch.from_pylist([totals])

    return training_df, fit_pca(
        merge_moments(
            training_df.select(vector_column).mapInArrow(
                compute_partition_moments, MOMENTS_SCHEMA
            ),
            [],
        ),
        [],
        count,
    )


def project_vectors(
    df: DataFrame, vector_column: str, axes: Sequence[Sequence[float]], count: int
) -> DataFrame:
    """Replace a vector column with its rounded projections ``pc1`` to ``pc<count>``. Components with no axis are null."""
    schema = df.drop(vector_column).schema.toNullable()
    for component in range(1, count + 1):
        schema.add(f"pc{component}", "double")

    def project_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch[vector_column])
            scores = [
                pa.array(round_half_up(vectors @ np.array(axis))) for axis in axes
            ]
            scores += [pa.nulls(batch.num_rows, pa.float64())] * (count - len(axes))
            yield pa.record_batch(
                batch.drop_columns(vector_column).columns + scores, schema.names
            )

    return df.mapInArrow(project_batches, schema)
