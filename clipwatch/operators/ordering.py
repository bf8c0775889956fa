"""Ranks, running totals and medians within groups of any size. With no keys, all rows form a single group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from clipwatch.functions.columns import ColumnOrName, to_aliased_columns
from clipwatch.operators.joins import Lookup
from clipwatch.session import pin


def _partition_by_clause(keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)}" if keys else ""


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by the SQL ``order_by`` clause, with a 1-based ``rank``.

    For counts up to 1000, Spark also applies the limit before the shuffle, so a large group does not cause skew.
    """
    rank = F.expr(
        f"row_number() OVER ({_partition_by_clause(keys)} ORDER BY {order_by})"
    )
    return df.withColumn("rank", rank).filter(f"rank <= {count}")


def first_row(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row of each group by the SQL ``order_by`` clause."""
    return top_rows(df, keys, order_by, 1).drop("rank")


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition ``df`` into evenly sized partitions. Sampling the boundaries costs an extra scan."""
    return df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Add a 0-based row number within each group, using one shuffle. A plain window would sort a group in one task."""
    sorted_df = _range_partition(df, keys, order_by).sortWithinPartitions(
        *keys, *order_by
    )
    partitioned = pin(sorted_df.withColumn("_place", monotonically_increasing_id()))
    preceding_count = (
        f"sum(size) OVER ({_partition_by_clause(keys)} ORDER BY _range) - size"
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*to_aliased_columns(size="count(*)", first="min(_place)"))
        .selectExpr(*keys, "_range", f"{preceding_count} - first AS _shift")
    )
    joined = Lookup.of(offsets).join(partitioned, [*keys, "_range"], hot_keys=False)
    return joined.selectExpr(*df.columns, f"_place + _shift AS {output_column}")


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], **exprs: str
) -> DataFrame:
    """Add cumulative sums of the SQL ``exprs`` within each group, plus each group's total as ``<name>_total``.

    Sums are computed per range partition, then offset by the totals of the group's preceding partitions.
    """
    partitioned = pin(_range_partition(df, keys, order_by))
    partition_clause = _partition_by_clause(keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            *to_aliased_columns(
                **{name: f"sum({expr})" for name, expr in exprs.items()}
            )
        )
        .selectExpr(
            *keys,
            "_range",
            *(
                f"sum({name}) OVER ({partition_clause} ORDER BY _range) - {name} AS _before_{name}"
                for name in exprs
            ),
            *(
                f"sum({name}) OVER ({partition_clause}) AS {name}_total"
                for name in exprs
            ),
        )
    )
    window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(F.expr(expr)).over(window) + col(f"_before_{name}")
        for name, expr in exprs.items()
    }
    joined = partitioned.join(offsets, [*keys, "_range"])
    return joined.withColumns(totals).drop(
        "_range", *(f"_before_{name}" for name in exprs)
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return each group's exact ``median`` without collecting its values in one task as ``F.median`` does."""
    value_counts = df.groupBy(*keys, value_column).agg(
        *to_aliased_columns(_copies="count(*)")
    )
    cumulative_counts = running_totals(
        value_counts, keys, [value_column], _place="_copies"
    )
    middle_values = cumulative_counts.filter(
        "2 * _place >= _place_total AND 2 * (_place - _copies) <= _place_total"
    )
    return middle_values.groupBy(*keys).agg(avg(value_column).alias("median"))
