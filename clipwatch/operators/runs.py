"""Group rows that are close in time into runs (gaps-and-islands sessionisation).

Each key's timeline is split into buckets that are processed independently. Only runs near a bucket boundary,
at most two per bucket, are shuffled to one task per key for merging. Times are integers in any consistent unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.session import pin


def _with_run_start(
    spans: DataFrame,
    partition_cols: Sequence[str],
    start_col: str,
    end_col: str,
    gap: int,
    order_by: str,
):
    """Add ``run_start``, the start time of the run that contains each span within its partition."""
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    new_run_start = f"if({start_col} - max({end_col}) OVER ({window} 1 PRECEDING) <= {gap}, NULL, {start_col})"
    marked = spans.withColumn("run_start", expr(new_run_start))
    return marked.withColumn(
        "run_start", expr(f"max(run_start) OVER ({window} CURRENT ROW)")
    )


def _near_bucket_boundary_sql(gap: int, width: int) -> str:
    return (
        f"(first - bucket * {width} <= {gap} OR (bucket + 1) * {width} - last <= {gap})"
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, **aggregates: str
) -> DataFrame:
    """Merge ``[first, last]`` intervals that are at most ``gap`` apart. ``keys`` must include a bucket column."""
    runs = _with_run_start(spans, keys, "first", "last", gap, "first, last").groupBy(
        *keys, "run_start"
    )
    return runs.agg(
        *to_aliased_columns(first="min(first)", last="max(last)", **aggregates)
    ).drop("run_start")


def merge_runs_across_buckets(
    runs: DataFrame, keys: Sequence[str], gap: int, width: int, **aggregates: str
) -> DataFrame:
    """Merge per-bucket runs across bucket boundaries. Each ``bucket`` covers ``width`` time units."""
    with_merge_key = runs.withColumn(
        "_lane", expr(f"if({_near_bucket_boundary_sql(gap, width)}, NULL, bucket)")
    )
    return merge_spans(with_merge_key, [*keys, "_lane"], gap, **aggregates).drop(
        "_lane"
    )


def label_runs(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    item_col: str,
    gap: int,
    width: int,
) -> DataFrame:
    """Assign each row to a run in which consecutive rows are at most ``gap`` apart.

    Rows are ordered by ``time_col``, then ``item_col``. The result adds ``run_start``, a 1-based ``run_position``,
    ``run_size`` and ``run_previous``, the ``item_col`` value of the preceding row in the run.
    """
    bucketed = pin(events).withColumn("bucket", expr(floor_div(time_col, width)))
    labelled = _with_run_start(
        bucketed, [*keys, "bucket"], time_col, time_col, gap, f"{time_col}, {item_col}"
    )
    labelled = labelled.withColumnRenamed("run_start", "first")
    local_run_keys = [*keys, "bucket", "first"]

    boundary_runs = (
        labelled.groupBy(*local_run_keys)
        .agg(
            *to_aliased_columns(
                last=f"max({time_col})",
                size="count(*)",
                last_item=f"max(struct({time_col}, {item_col})).{item_col}",
            )
        )
        .filter(_near_bucket_boundary_sql(gap, width))
    )
    run_window = f"PARTITION BY {', '.join(keys)}, run_start"
    merged_runs = _with_run_start(
        boundary_runs, keys, "first", "last", gap, "first"
    ).select(
        *local_run_keys,
        *to_aliased_columns(
            _start="run_start",
            _before=f"sum(size) OVER ({run_window} ORDER BY first) - size",
            _size=f"sum(size) OVER ({run_window})",
            _previous=f"lag(last_item) OVER ({run_window} ORDER BY first)",
        ),
    )

    local_window = f"PARTITION BY {', '.join(local_run_keys)}"
    ordered_window = f"{local_window} ORDER BY {time_col}, {item_col}"
    return labelled.join(merged_runs, local_run_keys, "left").select(
        *events.columns,
        *to_aliased_columns(
            run_start="coalesce(_start, first)",
            run_position=f"coalesce(_before, 0) + row_number() OVER ({ordered_window})",
            run_size=f"coalesce(_size, count(*) OVER ({local_window}))",
            run_previous=f"coalesce(lag({item_col}) OVER ({ordered_window}), _previous)",
        ),
    )
