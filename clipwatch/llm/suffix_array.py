"""The suffix array of many sequences and its longest common prefixes, with built-in functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import number_rows
from clipwatch.session import checkpoint_with_metrics, stage_to_parquet

SEQUENCE_WINDOW_SPEC = "PARTITION BY stop ORDER BY position"


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes. Return each one's ``position``, its ``place`` from 0, and its ``lcp`` with the one before.

    ``symbols`` has a row for each element: its ``position``, counting up by one within a sequence; the ``stop`` of
    its sequence, one past the last position; and its ``symbol``, a number that is not negative. Equal suffixes sort
    by position. No task holds more than one whole sequence at a time, however common a symbol is.
    """
    return _with_lcp(
        stage_to_parquet(
            number_rows(
                stage_to_parquet(_rank(symbols)), [], ["ranks", "position"], "place"
            )
        ),
        symbols,
    )


def _rank(symbols: DataFrame) -> DataFrame:
    """Give each suffix the ``ranks`` of its first 1, 2, 4... symbols, by prefix doubling (Manber and Myers, 1990).

    A suffix is open while longer prefixes could still tell it from another. A sequence drops out with its last
    open suffix, so one long repeat does not have all the others sorted again and again.
    """
    suffixes = symbols.selectExpr(
        "position",
        "stop",
        "symbol AS rank",
        "array(symbol) AS ranks",
        "true AS is_open",
    )
    closed, depth, any_open = [], 1, True
    while any_open:
        paired = suffixes.selectExpr(
            "*",
            f"lead(rank, {depth}, -1) OVER ({SEQUENCE_WINDOW_SPEC}) AS next",
            f"max(is_open) OVER ({SEQUENCE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS is_needed",
        )
        order = ["rank", "next", "position"]
        ordered = (
            paired.filter("is_needed")
            .repartitionByRange(*order)
            .sortWithinPartitions(*order)
        )
        numbered = stage_to_parquet(
            ordered.withColumn("number", monotonically_increasing_id())
        )
        pairs = numbered.groupBy("rank", "next").agg(
            *to_aliased_columns(
                first="min(number)",
                size="count(*)",
                goes_on=f"max(stop - position) > {2 * depth}",
            )
        )
        ties, found = checkpoint_with_metrics(
            pairs.filter("size > 1"), n_bytes="count(*) * 40", any_open="any(goes_on)"
        )
        joined = Lookup(ties, found["n_bytes"]).join(numbered, ["rank", "next"], "left")
        ranked = joined.selectExpr(
            "position",
            "stop",
            "coalesce(first, number) AS rank",
            "if(is_open, array_append(ranks, coalesce(first, number)), NULL) AS ranks",
            "is_open AS was_open",
            "coalesce(goes_on, false) AS is_open",
        )
        closed.append(
            ranked.filter("was_open AND NOT is_open").select(
                "position", "stop", "ranks"
            )
        )
        suffixes = ranked.drop("was_open")
        depth = 2 * depth
        any_open = found["any_open"]
    return reduce(DataFrame.union, closed).selectExpr(
        "*", f"lag(ranks[0]) OVER ({SEQUENCE_WINDOW_SPEC}) AS before"
    )


def _with_lcp(ordered: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the longest common prefixes from the irreducible ones (Kärkkäinen, Manzini and Puglisi, 2009).

    If two neighbours follow the same symbol, their common prefix is that of the position before, less one. The other
    prefixes add up to O(n log n), and their ranks give each to within a factor of two, so they are compared directly.
    """
    above = ordered.selectExpr(
        "place + 1 AS place", "struct(position, stop, ranks, before) AS other"
    )
    n_equal = "size(filter(zip_with(ranks, other.ranks, (mine, theirs) -> mine = theirs), equal -> equal))"
    bound = (
        f"if(other IS NULL OR before = other.before, 0L, shiftleft(1L, {n_equal}) - 1)"
    )
    most = f"least({bound}, stop - position, other.stop - other.position) AS most"
    sure = f"({bound} + 1) div 2 AS sure"
    neighbours = ordered.join(above, "place", "left")
    bounded = stage_to_parquet(
        neighbours.selectExpr(
            "position", "stop", "place", "other.position AS other", sure, most
        )
    )
    probes = bounded.filter("sure < most").selectExpr(
        "position", "other", "explode(sequence(sure, most - 1)) AS step"
    )
    mine, theirs = (
        symbols.selectExpr(f"position AS {side}_at", f"symbol AS {side}")
        for side in ("mine", "theirs")
    )
    compared = probes.join(mine, expr("mine_at = position + step")).join(
        theirs, expr("theirs_at = other + step")
    )
    mismatches = (
        compared.filter("mine != theirs")
        .groupBy("position")
        .agg(*to_aliased_columns(mismatch="min(step)"))
    )
    lcp = f"max(position + coalesce(mismatch, most)) OVER ({SEQUENCE_WINDOW_SPEC}) - position AS lcp"
    return bounded.join(mismatches, "position", "left").selectExpr(
        "position", "place", lcp
    )
