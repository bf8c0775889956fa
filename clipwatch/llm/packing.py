"""Best-fit packing of documents into training sequences, planned from a length histogram (Krell et al., 2021)."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipwatch.llm.tokenizing import tokenize
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import number_rows
from clipwatch.session import stage_to_parquet
from clipwatch.sources.tables import create_small_dataframe

_ID_BYTES = 4


class SlotRange(NamedTuple):
    """Slots for pieces of one length with ranks in ``[first_rank, end_rank)``, in sequences with the same layout."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, eos_id: int = 1
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, splitting only those that exceed it.

    Returns one row per piece: ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, ``length``,
    ``ids`` as little-endian uint32, ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.
    Every document ends with ``eos_id``, the only token for a null or empty text. Duplicate rows are packed separately.
    Pieces of equal length are assigned slots in hash order, so the result does not depend on input order or
    partitioning. Other columns are ignored, and empty input produces empty output.
    """
    capacity_bytes = _ID_BYTES * capacity
    pieces = (
        tokenize(docs, tokenizer_path, eos_id)
        .selectExpr(
            "doc_id",
            "ids",
            f"explode(sequence(0, int((length(ids) - 1) div {capacity_bytes}))) AS piece",
        )
        .withColumn(
            "ids",
            expr(f"substring(ids, piece * {capacity_bytes} + 1, {capacity_bytes})"),
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) div {_ID_BYTES} AS length",
            "ids",
        )
    )
    staged = stage_to_parquet(
        pieces.selectExpr(
            "*",
            "xxhash64(doc_id, ids) AS draw",
            "monotonically_increasing_id() AS number",
        )
    )
    packed = Lookup.of(place_pieces(staged, capacity, ["draw", "piece"])).join(
        staged, ["number"], hot_keys=False
    )
    return packed.select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )


def place_pieces(
    pieces: DataFrame, capacity: int, order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, given its unique ``number`` and its ``length``.

    Pieces of equal length are ranked by the ``order_by`` columns, then by ``number``. Only the length histogram is
    collected to the driver, which is at most ``capacity`` rows regardless of corpus size.
    """
    lengths = pieces.select("number", "length", *order_by)
    plan = plan_slots(dict(lengths.groupBy("length").count().collect()), capacity)
    slots = create_small_dataframe(
        pieces.sparkSession,
        plan,
        ", ".join(f"{name} BIGINT" for name in SlotRange._fields),
    )
    ranked = number_rows(lengths, ["length"], [*order_by, "number"], "rank")
    return (
        Lookup.of(slots)
        .join(ranked, ["length"])
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "number",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS p")
    )
    ids_expr = (
        "aggregate(p.ids, binary(''), (so_far, more) -> concat(so_far, more)) AS ids"
    )
    return pieces.selectExpr(
        "sequence_id", ids_expr, "p.doc_id AS doc_ids", "p.offset AS offsets"
    )


def plan_slots(length_counts: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Run best-fit decreasing bin packing on a length histogram, in time independent of the count of each length.

    Sequences with the same layout form a group of consecutive ids that is filled in a single step. Each length splits
    at most one group, into three.
    """
    if not all(0 < length <= capacity for length in length_counts):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    # Each group is (free space, first sequence id, sequence count). Start with one empty sequence per piece.
    groups = [(capacity, 0, sum(length_counts.values()))]
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_sequence, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            n_filled = min(n_sequences, (count - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                rank + n_filled * per_sequence,
                first_sequence,
                per_sequence,
                capacity - free_space,
            )
            rank += n_filled * per_sequence
            insort(
                groups, (free_space - per_sequence * length, first_sequence, n_filled)
            )
            if n_filled < n_sequences:
                insort(
                    groups,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
