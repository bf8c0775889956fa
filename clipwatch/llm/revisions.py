"""Measure how much an edit changes each document by MinHash similarity, with adjacent documents as a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    explode,
    get,
    lead,
    length,
    lit,
    sha2,
    split,
    struct,
    when,
)

from clipwatch.llm.fingerprints import MinHasher, to_hex
from clipwatch.session import task_count

_RANGES_PER_TASK = 16
_MIN_ID = -(2**63)


def compare_revisions(
    docs: DataFrame, edit: Column, hasher: MinHasher = MinHasher()
) -> DataFrame:
    """Fingerprint each document before and after ``edit``, an expression over ``text``, ``n_chars`` and ``next.text``.

    Returns both fingerprints, the SHA-256 of the edited text, and the document's similarity to the edited text
    (``near_edited``) and to the next document by descending id (``near_next``). The last document wraps to the first.

    Null text is treated as empty, and null ids sort last. Rows with the same id are ordered by text, so duplicate
    rows are adjacent. Returns one row per input row. Long texts are not truncated, other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    paired = _with_next_row(texts.withColumn("fingerprint", hasher.fingerprint("text")))
    edited = paired.withColumn("n_chars", length("text").cast("long")).withColumn(
        "edited", edit
    )
    return edited.withColumn("edited_fingerprint", hasher.fingerprint("edited")).select(
        "doc_id",
        "n_chars",
        sha2("edited", 256).alias("edited_sha256"),
        to_hex("fingerprint").alias("fingerprint"),
        to_hex("edited_fingerprint").alias("edited_fingerprint"),
        hasher.similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        hasher.similarity("fingerprint", "next.fingerprint").alias("near_next"),
    )


def _with_next_row(docs: DataFrame) -> DataFrame:
    """Add the ``next`` row by descending id (nulls last), wrapping around at the end. The texts are shuffled once.

    Ids are range-partitioned at quantiles. The row with the highest id in each range is also replicated to the end
    of the next higher range, so that ``lead`` works across partition boundaries.
    """
    keyed = docs.withColumn("id", coalesce(col("doc_id").cast("long"), lit(_MIN_ID)))
    n_ranges = _RANGES_PER_TASK * task_count(docs.sparkSession)
    probabilities_sql = (
        f"array({', '.join(f'{(i + 1) / n_ranges}D' for i in range(n_ranges))})"
    )
    quantiles_sql = f"array_append(approx_percentile(id, {probabilities_sql}, {4 * n_ranges}), max(id))"
    # Quantiles of large ids are rounded, so use the actual maximum id in each range as its upper bound.
    approx_bounds = sorted(set(keyed.selectExpr(quantiles_sql).first()[0] or [0]))
    max_ids = sorted(
        max_id
        for _, max_id in keyed.groupBy(_find_range_index(approx_bounds))
        .agg(F.max("id"))
        .collect()
    ) or [0]

    range_offsets = when(
        get(_bigint_array_literal(max_ids), "range") == col("id"), lit([0, 1])
    ).otherwise(lit([0]))
    bucketed = keyed.withColumn("range", _find_range_index(max_ids)).withColumn(
        "is_visitor", explode(range_offsets)
    )
    bucketed = bucketed.withColumn(
        "range", (col("range") + col("is_visitor")) % len(max_ids)
    )
    window = Window.partitionBy("range").orderBy("is_visitor", desc("id"), "text")
    next_row = struct(*(lead(name).over(window).alias(name) for name in docs.columns))
    return (
        bucketed.withColumn("next", next_row)
        .filter("is_visitor = 0")
        .select(*docs.columns, "next")
    )


def _bigint_array_literal(values: list[int]) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _find_range_index(bounds: list[int]) -> Column:
    """Count the range bounds below ``id`` by binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(_bigint_array_literal(bounds), index + step - 1) < col("id"),
            index + step,
        ).otherwise(index)

    return aggregate(
        lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance,
    )
