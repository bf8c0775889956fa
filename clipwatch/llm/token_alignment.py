"""Align the tokens of two tokenizers across a corpus, and score each document by how common its alignments are.

A is a byte-level BPE tokenizer and B a SentencePiece model. Both encode the text with a leading space and no special
tokens. Shared token boundaries split the tokens into *groups*, and each A token has a *link* to each B token in its
group. The corpus is tokenized once, into an inverted index with document bitmaps for every linked pair of ids. Counts
are bitmap popcounts, and the bitmaps map scores back to documents. Neither text nor individual links are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    expr,
    isnotnull,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwatch.functions.columns import ColumnOrName, to_aliased_columns
from clipwatch.llm.batches import (
    RaggedArray,
    cache_per_worker,
    iter_row_slices,
    encode_utf8,
)
from clipwatch.llm.pair_bitmaps import N_SLOTS, Bitmaps, popcounts, sum_scores_by_slot
from clipwatch.llm.token_groups import ID_BITS, TokenAligner, count_codes, count_links
from clipwatch.session import stage_to_parquet

_PAIR_KEY = ["a_id", "b_id"]
_DOCUMENT_SCHEMA = (
    "slot INT, doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING"
)
_POSTING_SCHEMA = (
    "a_id INT, b_id INT, n_docs BIGINT, n_links BIGINT, places BINARY, words BINARY"
)
_SCORE_COLUMNS = ["n_links", "n_best", "count_sum"]
_BYTES_AT_ONCE = 1 << 19
# Flush a block early once its bitmaps reach this many words, to bound the memory of every task that processes it.
_BLOCK_WORDS = 1 << 19


class LinkIndex(NamedTuple):
    """The aligned ``documents``, keyed by ``block`` and ``slot``, and the ``postings`` per token pair and block."""

    documents: DataFrame
    postings: DataFrame


def index_links(
    docs: DataFrame,
    bpe_path: str,
    sentencepiece_path: str,
    transform_groups: Callable[[Column], Column] | None = None,
) -> LinkIndex:
    """Align all documents and stage the index of their links in shared storage.

    Each document has its ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups``, and the token ids of its
    ``groups`` in the format ``a1,a2|b1;a3|b2,b3``. That string is four times as long as the text, so pass
    ``transform_groups`` to reduce it before it is written.

    A text has no tokens if it is null or empty, or if either tokenization fails to round-trip. Special token strings
    are treated as plain text. Every row is a separate document, including duplicates and rows with null ids. Long
    texts and groups are not truncated, other columns are ignored, and empty input produces empty output.
    """
    vocabularies = (
        Path(bpe_path).read_text(encoding="utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )
    get_aligner = cache_per_worker(docs.sparkSession, TokenAligner, *vocabularies)
    schema = StructType.fromDDL(f"block BIGINT, {_DOCUMENT_SCHEMA}, {_POSTING_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(block_id: int, columns: dict[str, Any]) -> pa.RecordBatch:
        n_rows = len(next(iter(columns.values())))
        null_columns = {
            field.name: pa.nulls(n_rows, field.type) for field in arrow_schema
        }
        return pa.record_batch(
            null_columns | columns | {"block": np.full(n_rows, block_id)}
        ).cast(arrow_schema)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id, n_used_slots, parts = None, 0, []
        for batch in _split_batches_for_blocks(batches):
            if (
                n_used_slots + len(batch) > N_SLOTS
                or sum(len(part.words) for part in parts) >= _BLOCK_WORDS
            ):
                yield to_record_batch(block_id, _build_postings(parts))
                n_used_slots, parts = 0, []
            block_id = block_id if parts else batch["row"][0].as_py()
            codes = get_aligner()(batch["text"])
            slots = np.arange(n_used_slots, n_used_slots + len(batch))
            doc_columns = {
                "slot": slots,
                "doc_id": batch["doc_id"],
                "groups": get_aligner().spell_groups(codes),
            }
            yield to_record_batch(block_id, doc_columns | count_codes(codes))
            pairs, rows, counts = count_links(codes)
            parts.append(Bitmaps.of_postings(pairs, slots[rows], counts))
            n_used_slots += len(batch)
        if parts:
            yield to_record_batch(block_id, _build_postings(parts))

    id_columns = to_aliased_columns(
        doc_id="bigint(doc_id)", row="monotonically_increasing_id()"
    )
    indexed = docs.select(*id_columns, encode_utf8("text").alias("text")).mapInArrow(
        index_partition, schema
    )
    staged = stage_to_parquet(
        indexed.withColumn("groups", transform_groups(col("groups")))
        if transform_groups
        else indexed
    )
    column_sets = (
        StructType.fromDDL(ddl).names for ddl in (_DOCUMENT_SCHEMA, _POSTING_SCHEMA)
    )
    return LinkIndex(
        *(
            staged.where(isnotnull(names[0])).select("block", *names)
            for names in column_sets
        )
    )


def count_pairs(index: LinkIndex) -> DataFrame:
    """Return the document frequency ``n_docs`` and total ``n_links`` of each linked ``a_id``, ``b_id`` pair.

    ``is_best`` marks the pairs with the highest document frequency for each ``a_id``; several may tie.
    """
    # Each document belongs to exactly one block, so per-block popcounts sum to the popcount of the whole bitmap.
    counts = index.postings.groupBy(*_PAIR_KEY).agg(
        *to_aliased_columns(n_docs="sum(n_docs)", n_links="sum(n_links)")
    )
    return counts.withColumn(
        "is_best", expr("n_docs = max(n_docs) OVER (PARTITION BY a_id)")
    )


def score_documents(index: LinkIndex) -> DataFrame:
    """Add each document's ``n_links``, ``n_best`` (links marked ``is_best``) and ``count_sum`` (summed ``n_docs``).

    A document without tokens gets zeros. The bitmaps are shuffled once, by block.
    """
    schema = StructType.fromDDL(
        ", ".join(
            ["block BIGINT, slot INT", *(f"{name} BIGINT" for name in _SCORE_COLUMNS)]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    def score_block(bitmaps: pa.Table, counts: pa.Table) -> pa.Table:
        bitmaps, counts = (
            table.sort_by([(name, "ascending") for name in _PAIR_KEY])
            for table in (bitmaps, counts)
        )
        word_positions = RaggedArray.of_binary(
            bitmaps["places"].combine_chunks(), "<u2"
        )
        words = RaggedArray.of_binary(bitmaps["words"].combine_chunks(), "<u8")
        scores = np.array(
            [
                np.ones(len(counts), np.int64),
                counts["is_best"].to_numpy(),
                counts["n_docs"].to_numpy(),
            ]
        )
        totals = sum_scores_by_slot(word_positions, words, scores)
        slots = np.flatnonzero(totals[0])
        return pa.table(
            [pa.repeat(bitmaps["block"][0], len(slots)), slots, *totals[:, slots]],
            schema=arrow_schema,
        )

    pair_counts = index.postings.select("block", *_PAIR_KEY).join(
        count_pairs(index).drop("n_links"), _PAIR_KEY
    )
    by_block = index.postings.select("block", *_PAIR_KEY, "places", "words").groupBy(
        "block"
    )
    totals = by_block.cogroup(
        pair_counts.toDF(*pair_counts.columns).groupBy("block")
    ).applyInArrow(score_block, schema)
    return (
        index.documents.join(totals, ["block", "slot"], "left")
        .drop("block", "slot")
        .fillna(0, _SCORE_COLUMNS)
    )


def parse_groups(groups: ColumnOrName) -> Column:
    """Parse a document's ``groups`` string into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        id_arrays = (
            split(substring_index(group, "|", end), ",").cast("array<int>")
            for end in (1, -1)
        )
        return struct(*(ids.alias(name) for ids, name in zip(id_arrays, "ab")))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def _split_batches_for_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches to limit their text size and keep their row count within a block's slot count."""
    for batch in batches:
        for row_slice in iter_row_slices(
            RaggedArray.of_binary(batch["text"]).lengths + _BYTES_AT_ONCE // N_SLOTS,
            _BYTES_AT_ONCE,
        ):
            yield batch[row_slice]


def _build_postings(parts: list[Bitmaps]) -> dict[str, Any]:
    pairs, word_positions, words = Bitmaps.union(parts).by_pair()
    columns = [
        *np.divmod(pairs, 1 << ID_BITS),
        *popcounts(word_positions, words),
        word_positions.to_binary(),
        words.to_binary(),
    ]
    return dict(zip([*_PAIR_KEY, "n_docs", "n_links", "places", "words"], columns))
