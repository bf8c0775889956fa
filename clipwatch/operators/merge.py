"""Idempotent upserts and appends to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clipwatch.operators.ordering import first_row
from clipwatch.session import pin
from clipwatch.sources.tables import AppendOnlyTable


def upsert_latest(table: AppendOnlyTable, df: DataFrame, order_by: str) -> None:
    """Upsert the rows that are new or newer than the existing row with the same key.

    ``df`` must have one row per table key. ``order_by`` is a SQL ordering that sorts the latest row first.
    """
    if table.exists():
        incoming = pin(df.selectExpr(*table.columns, "true AS _offered"))
        existing = table.read_matching(incoming).selectExpr("*", "false")
        df = first_row(
            incoming.union(existing), table.keys, f"{order_by}, _offered"
        ).filter("_offered")
    table.write(df)


def filter_new_rows(table: AppendOnlyTable, df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` are not in the table. Only the partitions matching the incoming rows are read."""
    if not table.exists():
        return df
    incoming = pin(df)
    return incoming.join(
        table.read_near(incoming).select(*keys), list(keys), "left_anti"
    )


def append_new(table: AppendOnlyTable, df: DataFrame, *keys: str) -> None:
    """Append the rows whose ``keys`` are not yet in the table."""
    table.write(filter_new_rows(table, df, *keys))
