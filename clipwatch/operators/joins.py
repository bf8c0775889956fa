"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from clipwatch.functions.columns import ColumnOrName, to_aliased_columns
from clipwatch.session import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.clipwatch.broadcastBytes"
_BROADCAST_LIMIT = 32 << 20
_NUM_SALTS = 1024
# Salts must be deterministic on recomputation, which floating-point sums and collected arrays may not be.
_EXACT_TYPES = {"string", "int", "bigint", "timestamp_ntz"}


def broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_BROADCAST_LIMIT)))


def estimate_size_sql(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that estimates the size of ``columns`` in bytes, erring on the high side."""
    return f"coalesce(sum(octet_length(to_json(struct({', '.join(columns)})))), 0)"


def salted_join(
    facts: DataFrame,
    on: Sequence[str],
    lookup_fn: Callable[[DataFrame], DataFrame],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to the result of ``lookup_fn`` on their join keys, salting each key across many tasks.

    ``lookup_fn`` receives the distinct (key, salt) pairs, so the number of rows per key is bounded. It may
    join and filter these rows but must preserve their columns. ``facts`` is scanned twice.
    """
    hash_columns = [name for name, dtype in facts.dtypes if dtype in _EXACT_TYPES]
    salted = facts.withColumn(
        "_salt", expr(f"pmod(hash({', '.join(hash_columns)}), {_NUM_SALTS})")
    )
    salted_lookup = lookup_fn(salted.select(*on, "_salt").distinct())
    return salted.join(salted_lookup, [*on, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class Lookup:
    """The smaller side of a join and its measured size. Broadcast only if it fits within the broadcast limit."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        checkpointed, metrics = checkpoint_with_metrics(
            df, n_bytes=estimate_size_sql(df.columns)
        )
        return cls(checkpointed, metrics["n_bytes"])

    def select(self, *columns: ColumnOrName) -> Lookup:
        return Lookup(self.rows.select(*columns), self.n_bytes)

    def join(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        hot_keys: bool = True,
    ) -> DataFrame:
        """Join ``facts`` (on the left) to the lookup.

        If the lookup is too large to broadcast, fall back to a sort-merge join, salted unless ``hot_keys`` is False.
        """
        if self.n_bytes <= broadcast_limit(self.rows):
            return facts.join(broadcast(self.rows), list(on), how)
        if not hot_keys:
            return facts.join(self.rows.hint("merge"), list(on), how)
        return salted_join(
            facts,
            on,
            lambda salted_keys: salted_keys.join(self.rows.hint("merge"), list(on)),
            how,
        )


def prefix_join(
    facts: DataFrame,
    text_column: str,
    lookup: Lookup,
    prefix_column: str,
    prefix_lengths: Sequence[int],
) -> DataFrame:
    """Join ``facts`` to ``lookup`` where ``text_column`` starts with ``prefix_column``.

    ``prefix_lengths`` lists the distinct prefix lengths. Truncating the text to each length makes this
    an equi-join, whose cost per fact row does not grow with the number of lookup rows.
    """
    candidates = facts.withColumn(
        "_length", expr(f"explode(array({', '.join(map(str, prefix_lengths or [0]))}))")
    )
    candidates = candidates.filter(f"_length <= length({text_column})").withColumn(
        prefix_column, expr(f"left({text_column}, _length)")
    )
    return lookup.join(candidates.drop("_length"), [prefix_column])


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like a window function but salted so that a group spans many tasks.

    Each aggregate is a SQL call to ``sum``, ``min`` or ``max``. The ``salt_by`` column must vary
    within a group. Rows with a null key get null aggregates.
    """
    salted = df.withColumn("_salt", expr(f"pmod(hash({salt_by}), {_NUM_SALTS})"))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(*to_aliased_columns(**aggregates))
    group_window = f"OVER (PARTITION BY {', '.join(keys)})"
    merge_exprs = {
        name: f"{sql.partition('(')[0]}({name}) {group_window}"
        for name, sql in aggregates.items()
    }
    return salted.join(
        partial_aggs.select(*keys, "_salt", *to_aliased_columns(**merge_exprs)),
        [*keys, "_salt"],
        "left",
    ).drop("_salt")
