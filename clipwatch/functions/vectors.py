"""Expressions on numeric arrays. They avoid higher-order functions, which Spark interprets element by element."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def is_finite(vector: str) -> Column:
    """Check that an array is non-empty and contains no null, NaN or infinity. Never returns null."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    return expr(
        f"""(array_max({vector}) < double('inf') AND array_min({vector}) > double('-inf')
             AND NOT array_contains({vector}, double('inf'))) IS TRUE"""
    )


def dot(left: str, right: str, n_dims: int) -> Column:
    """Return the dot product of two arrays of length ``n_dims``."""
    return expr(" + ".join(f"{left}[{dim}] * {right}[{dim}]" for dim in range(n_dims)))


def difference(left: str, right: str, n_dims: int) -> Column:
    return expr(
        f"array({', '.join(f'{left}[{dim}] - {right}[{dim}]' for dim in range(n_dims))})"
    )


def aggregate_elementwise(agg_func: str, vector: str, n_dims: int) -> Column:
    """Apply a SQL aggregate function, such as ``avg``, element-wise to an array column."""
    return expr(
        f"array({', '.join(f'{agg_func}({vector}[{dim}])' for dim in range(n_dims))})"
    )


def array_to_columns(vector: str, n_dims: int) -> list[Column]:
    """Expand an array into columns ``c0``, ``c1`` and so on."""
    return [expr(f"{vector}[{dim}] AS c{dim}") for dim in range(n_dims)]
