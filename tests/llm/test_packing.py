import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from hypothesis import given
from hypothesis import strategies as st

from clipwatch.llm.packing import assemble_sequences, pack_documents, plan_slots
from clipwatch.llm.queries import TRAINING_VOCABULARY, packed_pieces
from clipwatch.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    read_parquet_rows,
    encode_training_ids,
)

VOCABULARY = resolve_vocabulary_path(TRAINING_VOCABULARY)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_validated_loads(placements):
    """Assert that each sequence's pieces are contiguous, and return the sorted token counts of the sequences."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (zip(*pieces) for pieces in sequences.values()):
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return sorted(sum(pieces[-1]) for pieces in sequences.values())


def reference_pieces(rows, capacity):
    for (doc_id, _), token_bytes in zip(
        rows, encode_training_ids(text for _, text in rows)
    ):
        for piece_idx, start in enumerate(range(0, len(token_bytes) // 4, capacity)):
            piece_bytes = token_bytes[4 * start : 4 * (start + capacity)]
            yield doc_id, piece_idx, start, len(piece_bytes) // 4, piece_bytes


@given(st.lists(st.integers(1, 20), max_size=80))
def test_packing_plan_matches_best_fit_decreasing(lengths):
    placements = [
        (
            slots.first_sequence + sequence_idx,
            slots.first_offset + slot_idx * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 20)
        for sequence_idx, slot_idx in (
            divmod(n, slots.per_sequence)
            for n in range(slots.end_rank - slots.first_rank)
        )
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_validated_loads(placements) == best_fit_loads(lengths, 20)


def test_packing_plan_size_is_bounded_for_trillions_of_pieces():
    assert (
        len(
            list(
                plan_slots(
                    {length: 10**12 // length for length in range(1, 4097)}, 4096
                )
            )
        )
        < 50_000
    )


def test_edge_case_rows(odd_docs, either_join):
    packed_df = pack_documents(odd_docs, VOCABULARY, capacity=128)
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        reference_pieces(EDGE_CASE_ROWS, 128)
    )
    loads = get_validated_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == best_fit_loads([row.length for row in rows], 128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packing_is_independent_of_input_order(spark):
    rows = [*EDGE_CASE_ROWS, *((seed % 50, make_prose(seed, 6)) for seed in range(200))]
    docs_df = documents(spark, rows)
    reversed_df = documents(spark, rows[::-1]).repartition(5)
    assert to_multiset(pack_documents(docs_df, VOCABULARY, 64)) == to_multiset(
        pack_documents(reversed_df, VOCABULARY, 64)
    )


def test_empty_input(no_docs):
    assert pack_documents(no_docs, VOCABULARY).collect() == []


def test_job_matches_reference(spark, sample_data):
    rows = packed_pieces(spark, sample_data).collect()
    expected = [
        (*metadata, zlib.crc32(piece_bytes))
        for *metadata, piece_bytes in reference_pieces(
            read_parquet_rows(sample_data), 4096
        )
    ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    loads = get_validated_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads[-1] <= 4096 and sum(loads) > 0.99 * 4096 * len(loads)
