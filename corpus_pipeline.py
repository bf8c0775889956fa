"""Build training sequences from raw documents through quality filtering, deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the directory of input tables. All stages except
the last preserve the input columns. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from clipwatch.llm.line_dedup import dedup_lines
from clipwatch.llm.packing import pack_documents
from clipwatch.llm.quality import resample_by_quality
from clipwatch.llm.queries import TRAINING_VOCABULARY, read_table
from clipwatch.llm.simhash import drop_near_duplicates
from clipwatch.llm.tokenizing import resolve_vocabulary_path
from clipwatch.session import output_folder
from clipwatch.sources.folders import exists
from clipwatch.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or blank text.

    Duplicate rows are kept or dropped together. Long texts are scored without truncation.
    """
    return resample_by_quality(docs, read_table(spark, sf_dir, "labels")).apply(docs)


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line spans, keeping the first occurrence, then drop emptied documents and recompute ``n_chars``.

    Null and empty texts are unchanged. Duplicate rows get the same text. Long texts are searched without truncation.
    """
    deduplicated = dedup_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each SimHash cluster. Duplicate rows form a cluster, as do texts without words.

    The previous stage removes the lines that near-duplicates share, so rows are also compared by their original text
    in ``documents``, if that table exists. Long texts are shingled without truncation.
    """
    originals = (
        read_table(spark, sf_dir, "documents")
        if exists(spark, f"{sf_dir}/documents.parquet")
        else None
    )
    return drop_near_duplicates(
        docs, shingle_words=3, max_distance=2, originals=originals
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, returning chunks with their token ids and sequence positions.

    A null or empty text yields only the end-of-text token. Long texts are split into as many chunks as needed.
    """
    return pack_documents(
        docs, resolve_vocabulary_path(TRAINING_VOCABULARY)
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output under ``out`` and reading it back for the next."""
    output_dir = output_folder(spark, out)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = write_table(transform(spark, docs, sf_dir), f"{output_dir}/{stage_name}")
    return docs
