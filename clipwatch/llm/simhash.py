"""Near-duplicate detection by SimHash (Charikar, 2002), with fingerprints compared 64 at a time in bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.llm.batches import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    ranges,
    iter_row_slices,
)
from clipwatch.llm.documents import DOCUMENT_KEY, join_decisions, key_columns
from clipwatch.llm.words import (
    WHITESPACE_SPLIT_CLASSES,
    shingle_starts,
    split_words,
    xxh64,
)
from clipwatch.operators.components import find_component_representatives
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import first_row
from clipwatch.session import checkpoint_with_metrics, stage_to_parquet

_LINES_SQL = r"split(text, '\n')"
_LANES = 64
_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8
_FINGERPRINTS_PER_BATCH = 1 << 15
_COMPARISONS_PER_BATCH = 1 << 16
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its component.

    Words are split on ASCII whitespace, and A to Z are lowercased. A fingerprint bit is set if it is set in the XXH64
    of more than half of the shingles. Fingerprints within a Hamming distance of ``max_distance`` are linked, and the
    links are followed transitively to form connected components.

    A text shorter than a shingle is one shingle. Texts without words, including nulls, have fingerprint 0 and so are
    duplicates of each other. Returns one row per input row; ``component_id`` is null only if all ids in the component
    are null. A bit with a tied vote is 0. Long texts are not truncated, other columns are ignored, and empty input
    produces empty output.
    """
    labelled = _with_component_leaders(
        stage_to_parquet(
            _compute_fingerprints(
                docs, to_aliased_columns(doc_id="bigint(doc_id)"), shingle_words
            )
        ),
        max_distance,
    )
    duplicate_groups = (
        labelled.groupBy("leader")
        .agg(*to_aliased_columns(least="min(doc_id)", size="count(*)"))
        .filter("size > 1")
    )
    joined = Lookup.of(duplicate_groups.drop("size")).join(labelled, ["leader"], "left")
    return joined.selectExpr(
        "doc_id", "fingerprint", "coalesce(least, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, from each component found by ``simhash_components``.

    The row with the lowest ``doc_id`` is kept. If several rows share that id, including exact duplicates, only one is
    kept. Long texts are not truncated, other columns may have any name, and empty input produces empty output.

    Removing the lines that two near duplicates share makes them look dissimilar. If lines have been removed, pass
    ``originals``: a row is then also dropped if its original is a near duplicate of the original of a row with a lower
    id. A row's original has the same id and contains its longest line. Rows without one are compared by their own
    text only.
    """
    keys = key_columns()
    order_by = ", ".join(DOCUMENT_KEY)
    if originals is not None:
        keys += to_aliased_columns(
            line=f"xxhash64(array_max(transform({_LINES_SQL}, line -> struct(octet_length(line), line))).line)"
        )
    labelled = _with_component_leaders(
        stage_to_parquet(_compute_fingerprints(docs, keys, shingle_words)), max_distance
    )
    key_counts = stage_to_parquet(
        labelled.groupBy(*labelled.drop("fingerprint").columns).agg(
            *to_aliased_columns(n_rows="count(*)")
        )
    )
    retained = first_row(key_counts, ["leader"], order_by)
    if originals is not None:
        labelled_originals = _with_component_leaders(
            stage_to_parquet(
                _join_original_fingerprints(key_counts, originals, shingle_words)
            ),
            max_distance,
        )
        duplicates = labelled_originals.join(
            first_row(labelled_originals, ["leader"], order_by),
            DOCUMENT_KEY,
            "left_anti",
        )
        retained = stage_to_parquet(
            retained.join(duplicates, DOCUMENT_KEY, "left_anti")
        )
    duplicate_keys = key_counts.join(
        retained.filter("n_rows = 1"), DOCUMENT_KEY, "left_anti"
    ).select(*DOCUMENT_KEY)
    tied_rows = join_decisions(
        docs, retained.filter("n_rows > 1").select(*DOCUMENT_KEY), "left_semi"
    )
    deduplicated = first_row(tied_rows, DOCUMENT_KEY, "to_json(row)")
    return (
        join_decisions(docs, duplicate_keys, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket: int = 4096,
    as_stars: bool = False,
) -> DataFrame:
    """Return pairs ``a``, ``b`` of the distinct ``fingerprints`` within ``max_distance``, each pair at least once.

    The bits are split into ``max_distance + 1`` bands. A matching pair agrees on at least one whole band, so it shares
    a bucket. Buckets larger than ``max_bucket`` are split recursively on their remaining bits. This loses no pairs and
    always terminates, because the number of remaining bits bounds the number of distinct fingerprints in a bucket.

    ``as_stars`` replaces a bucket's pairs with at most one edge per fingerprint, preserving the connected components.
    A dense cluster of near duplicates then emits no more rows than it has members.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            "max_distance must be at least 0, and max_bucket at least 2 to its power"
        )
    n_bands, masks, bounded_parts = max_distance + 1, [0], []
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    while masks:
        refined_masks_sql = ", ".join(
            f"{mask}L, array({', '.join(f'{m}L' for m in _refine_mask(mask, n_bands))})"
            for mask in masks
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({refined_masks_sql})[mask]) AS mask"
        )
        bucketed = bucketed.withColumn("bucket", expr("fingerprint & mask"))
        bucket_sizes = bucketed.groupBy("mask", "bucket").count()
        oversized_buckets, metrics = checkpoint_with_metrics(
            bucket_sizes.filter(f"count > {max_bucket}"),
            n="count(*)",
            masks="collect_set(mask)",
        )
        oversized_lookup, masks = (
            Lookup(oversized_buckets, n_bytes=24 * metrics["n"]),
            metrics["masks"],
        )
        bounded_parts.append(
            oversized_lookup.join(bucketed, ["mask", "bucket"], "left_anti")
        )
        pending = oversized_lookup.join(bucketed, ["mask", "bucket"], "left_semi")

    def find_bucket_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["members"].value_lengths().to_numpy()
            for row_slice in iter_row_slices(lengths, _FINGERPRINTS_PER_BATCH):
                members = batch["members"][row_slice].flatten().to_numpy()
                pairs = find_pairs_within_radius(
                    RaggedArray(members, lengths_to_offsets(lengths[row_slice])),
                    max_distance,
                )
                for src, dst in (
                    [_build_star_edges(pairs, len(members))] if as_stars else pairs
                ):
                    yield pa.record_batch({"a": members[src], "b": members[dst]})

    buckets = reduce(DataFrame.union, bounded_parts).groupBy("mask", "bucket")
    members = buckets.agg(
        *to_aliased_columns(members="sort_array(collect_list(fingerprint))")
    ).filter("size(members) > 1")
    return members.select("members").mapInArrow(find_bucket_edges, "a BIGINT, b BIGINT")


def find_pairs_within_radius(
    buckets: RaggedArray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of fingerprints that share a bucket and differ in at most ``radius`` bits.

    Every 64 fingerprints form a block, stored as 64 bit planes: lane ``j`` of plane ``i`` is bit ``i`` of fingerprint
    ``j``. Each fingerprint probes the blocks that contain the rest of its bucket.
    """
    padded = np.pad(buckets.values, (0, -len(buckets.values) % _LANES))
    block_bits = _unpack_bits(padded).reshape(-1, _LANES, 64).transpose(2, 0, 1)
    planes = np.packbits(
        np.ascontiguousarray(block_bits), axis=2, bitorder="little"
    ).view("<u8")[:, :, 0]
    indices = np.arange(len(buckets.values))
    ends = np.repeat(buckets.offsets[1:], buckets.lengths)
    n_blocks = (ends - 1) // _LANES - indices // _LANES + 1
    for row_slice in iter_row_slices(n_blocks, _COMPARISONS_PER_BATCH):
        block_ranges = ranges(indices[row_slice] // _LANES, n_blocks[row_slice])
        probes = indices[row_slice][block_ranges.owners]
        blocks = block_ranges.values
        candidate_lanes = _lane_mask_from(
            probes + 1 - blocks * _LANES
        ) & ~_lane_mask_from(ends[probes] - blocks * _LANES)
        matches, lanes = _find_lanes_within_radius(
            buckets.values[probes], planes, blocks, candidate_lanes, radius
        )
        rows, lane_indices = np.nonzero(_unpack_bits(lanes))
        yield probes[matches[rows]], blocks[matches[rows]] * _LANES + lane_indices


def _build_star_edges(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], n_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the lowest index in its connected component, using union-find."""
    roots = np.arange(n_nodes)
    for src, dst in pairs:
        while (is_unmerged := roots[src] != roots[dst]).any():
            src = roots[src[is_unmerged]]
            dst = roots[dst[is_unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(n_nodes))
    return roots[non_roots], non_roots


def _find_lanes_within_radius(
    probes: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons with ``active_lanes`` within the radius.

    Hamming distances are accumulated in bit-sliced counters, initialized to overflow exactly when they exceed the
    radius. A comparison is pruned once all its lanes have overflowed.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = (1 << n_digits) - 1 - radius
    digits = [
        np.full(len(probes), _ALL_LANES_MASK * (initial_count >> digit & 1))
        for digit in range(n_digits)
    ]
    candidates = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two difference planes to the lowest digit and produces a single carry.
        parity = diff_a ^ diff_b
        digits[0], carry = digits[0] ^ parity, diff_a & diff_b | digits[0] & parity
        for digit in range(1, n_digits):
            digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
        active_lanes = active_lanes & ~carry
        if (plane + 2) % _PLANES_PER_CHECK == 0:
            active_indices = np.flatnonzero(active_lanes)
            candidates, probes, blocks, active_lanes, *digits = (
                array[active_indices]
                for array in (candidates, probes, blocks, active_lanes, *digits)
            )
    return candidates, active_lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return _ALL_LANES_MASK << np.clip(first_lane, 0, _LANES).astype(np.uint64)


def _refine_mask(mask: int, n_bands: int) -> list[int]:
    """Split the unset bits of a signed 64-bit mask into bands round-robin, and return the mask extended by each."""
    unset_bits = [
        bit
        for bit in [*(1 << shift for shift in range(63)), -(1 << 63)]
        if not mask & bit
    ]
    return [mask | sum(unset_bits[band::n_bands]) for band in range(n_bands)]


def _compute_fingerprints(
    docs: DataFrame, keys: list[Column], shingle_words: int
) -> DataFrame:
    return map_texts(
        docs,
        lambda texts: {"fingerprint": _simhash(texts, shingle_words)},
        "fingerprint BIGINT",
        keys,
    )


def _join_original_fingerprints(
    df: DataFrame, originals: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each row's ``DOCUMENT_KEY`` and its original's ``fingerprint``, matching on id and ``line`` hash."""
    keys = [
        key_columns()[0],
        *to_aliased_columns(
            lines=f"array_distinct(transform({_LINES_SQL}, line -> xxhash64(line)))"
        ),
    ]
    unique_originals = first_row(
        _compute_fingerprints(originals, keys, shingle_words),
        ["id"],
        "fingerprint, lines",
    )
    return (
        df.join(unique_originals, "id")
        .filter("array_contains(lines, line)")
        .select(*DOCUMENT_KEY, "fingerprint")
    )


def _with_component_leaders(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``leader``, the representative of its connected component, to each staged ``fingerprint``."""
    leaders = find_component_representatives(
        find_near_duplicate_edges(
            stage_to_parquet(fingerprints.select("fingerprint").distinct()),
            max_distance,
            as_stars=True,
        )
    )
    joined = Lookup.of(leaders.toDF("fingerprint", "leader")).join(
        fingerprints, ["fingerprint"], "left"
    )
    return joined.withColumn("leader", coalesce("leader", "fingerprint"))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(texts, WHITESPACE_SPLIT_CLASSES, lower=True)
    starts, widths = shingle_starts(offsets, shingle_words)
    parts = [
        words.take(pa.array(starts.values + i, mask=i >= widths))
        for i in range(shingle_words)
    ]
    hashes = xxh64(
        pc.binary_join_element_wise(
            *parts, pa.scalar(b" ", words.type), null_handling="skip"
        )
    )
    bin_offsets = starts.owners * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > starts.lengths[:, None], bitorder="little"
    ).view("<i8")
