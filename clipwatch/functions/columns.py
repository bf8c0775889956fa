"""Shared helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="SQL expression"`` pairs to aliased columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def round_fast(value: Column, decimals: int) -> Column:
    """Round a double when tie-breaking doesn't matter. Spark's ``round`` converts via a string and is much slower."""
    return rint(value * 10.0**decimals) / 10.0**decimals + 0.0


def floor_div(dividend: str, divisor: int | str) -> str:
    """Return SQL for exact integer floor division, including for negative dividends."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"
