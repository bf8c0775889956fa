"""Helpers for computing per-document decisions on narrow tables and joining them back to the full documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from clipwatch.operators.joins import Lookup

# Composite key that identifies a document even if its id is null or duplicated. It also defines the corpus sort order.
DOCUMENT_KEY = ["id", "digest"]

_MAX_ID = 2**63 - 1


def key_columns() -> list[Column]:
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64("text").alias("digest"),
    ]


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join documents to ``decisions``, which must have at most one row per ``DOCUMENT_KEY``.

    The original document columns are nested in the ``row`` struct to avoid name collisions. The text is shuffled
    only if the measured size of ``decisions`` is too large to broadcast.
    """
    keyed_df = docs.select(struct("*").alias("row"), *key_columns())
    return Lookup.of(decisions).join(keyed_df, DOCUMENT_KEY, how, hot_keys=False)
