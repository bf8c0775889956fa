"""Discover repeated audio clips with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

1. Extract *landmarks*, the frames at which the audio changes abruptly. The surrounding third of a second is
   hashed to a sketch of 512 random-hyperplane bits (Charikar, 2002).
2. Bucket the landmarks by a subset of their bits in each of several hash tables, and link similar sketches within
   each bucket. Key length and table count grow with the number of landmarks to keep bucket size and recall stable.
   Each connected component is a *motif*: the same moment of a clip across all of its plays.
   To limit shuffle volume on large inputs, tables are grouped into *families* whose keys share some bits. A landmark
   is shuffled once per family to the *cell* for those bits, which contains its bucket for every table in the family.
3. Group motifs that usually occur in sequence into clips. Adverts that are merely adjacent in a break stay separate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, xxhash64

from clipwatch.functions.columns import floor_div, to_aliased_columns
from clipwatch.kernels.alignment import Block
from clipwatch.operators.components import connected_components
from clipwatch.operators.frames import (
    LABELLED_SOURCE,
    WIDTH,
    frame_blocks,
    filter_valid_frames,
)
from clipwatch.operators.joins import Lookup
from clipwatch.operators.ordering import first_row
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.operators.runs import merge_runs_across_buckets, merge_spans
from clipwatch.session import pin, checkpoint_with_metrics, spread

_POOLED_FRAMES = 4
_WINDOW_FRAMES = 32
_SKETCH_WORDS = 8
# Sketches within this Hamming distance have a cosine similarity of about 0.85 or more.
_MAX_HAMMING_DISTANCE = 90
# Probability that two sketches at the maximum distance share no bucket. It is much lower for closer pairs.
_MISS_PROBABILITY = 0.05
_MIN_HASH_TABLES = 8
_USUAL_BUCKET = 256
_MAX_BUCKET_SIZE = 1024
_MIN_FAMILIES = 12
_USUAL_CELL = 1 << 18
_LARGEST_CELL = 1 << 20
# Higher recall within a cell would require too many hash tables per family.
_MAX_CELL_RECALL = 0.75
_EDGE_SCHEMA = "id BIGINT, anchor BIGINT"
_MIN_CHANGE = 1e-6
_STRETCH_FRAMES = 1 << 16


def _extract_landmarks(blocks: DataFrame) -> DataFrame:
    """Return each landmark's ``id`` and ``sketch``, and the ``first`` frame of its window."""
    pool_offsets = np.arange(0, _WINDOW_FRAMES, _POOLED_FRAMES)
    hyperplanes = np.random.default_rng(0).standard_normal(
        ((len(pool_offsets) - 1) * WIDTH, 64 * _SKETCH_WORDS)
    )

    def detect_landmarks(
        start: int, stop: int, frame_idx: np.ndarray, features: np.ndarray
    ) -> Iterator[ColumnBatch]:
        block = Block(
            start, stop, frame_idx, features.reshape(-1, WIDTH), margin=_WINDOW_FRAMES
        )
        counts = sliding_window_view(block.present, _POOLED_FRAMES).sum(axis=1)
        pooled = (
            sum(block.frames[k : k + len(counts)] for k in range(_POOLED_FRAMES))
            / counts.clip(1)[:, None]
        )
        change = np.linalg.norm(
            pooled[_POOLED_FRAMES:] - pooled[:-_POOLED_FRAMES], axis=1
        )

        window_starts = np.arange(
            max(block.first, start - _WINDOW_FRAMES + 1),
            block.last - _WINDOW_FRAMES + 2,
        )
        windows = (window_starts - block.origin)[:, None] + pool_offsets
        centres = windows[:, len(pool_offsets) // 2 - 1]
        nearby_change = change[
            centres[:, None] + np.arange(-_POOLED_FRAMES + 1, _POOLED_FRAMES)
        ]
        is_landmark = (nearby_change.argmax(axis=1) == _POOLED_FRAMES - 1) & (
            change[centres] > _MIN_CHANGE
        )
        is_landmark &= counts[windows].all(axis=1)
        if is_landmark.any():
            # Differences between pooled frames are invariant to the channel's frequency response.
            deltas = np.diff(pooled[windows[is_landmark]], axis=1).reshape(
                -1, len(hyperplanes)
            )
            words = np.packbits(deltas @ hyperplanes > 0, axis=1).view(np.int64)
            yield {
                "first": window_starts[is_landmark],
                **{f"word{n}": word for n, word in enumerate(words.T)},
            }

    word_cols = [f"word{n}" for n in range(_SKETCH_WORDS)]
    schema = ", ".join(f"{name} BIGINT" for name in ["first", *word_cols])
    landmarks = map_rows(
        blocks,
        detect_landmarks,
        schema,
        keep=LABELLED_SOURCE,
        inputs=["start", "stop", "frame_idx", "features"],
    )
    key_cols = [*LABELLED_SOURCE, "first"]
    return landmarks.select(
        *key_cols, xxhash64(*key_cols).alias("id"), array(*word_cols).alias("sketch")
    )


def _collision_probability(n_bits: int) -> float:
    """Return the probability that two sketches at the maximum Hamming distance agree on ``n_bits`` sampled bits."""
    return (1 - _MAX_HAMMING_DISTANCE / (64 * _SKETCH_WORDS)) ** n_bits


def _required_trials(
    hit_probability: float, miss_probability: float = _MISS_PROBABILITY
) -> int:
    return math.ceil(math.log(miss_probability) / math.log1p(-hit_probability))


def _choose_family_params(count: int) -> tuple[int, int]:
    """Return the number of table families and of shared key bits per family for ``count`` landmarks."""
    shared_bits = (count // _USUAL_CELL).bit_length()
    return (
        max(
            _required_trials(_MAX_CELL_RECALL * _collision_probability(shared_bits)),
            _MIN_FAMILIES,
        ),
        shared_bits,
    )


def _key_masks(count: int) -> np.ndarray:
    """Sample the LSH key bits for ``count`` landmarks. Return one row per table, with one bitmask per sketch word.

    Families, if used, occupy contiguous row ranges of equal size. The miss probability is the same either way.
    """
    n_bits = 64 * _SKETCH_WORDS
    key_bits = max((count // _USUAL_BUCKET).bit_length(), 1)
    rng = np.random.default_rng(0)
    if count < _USUAL_CELL:
        bit_indices = rng.integers(
            n_bits,
            size=(
                max(
                    _required_trials(_collision_probability(key_bits)), _MIN_HASH_TABLES
                ),
                key_bits,
            ),
        )
    else:
        n_families, shared_bits = _choose_family_params(count)
        cell_recall = (
            1 - _MISS_PROBABILITY ** (1 / n_families)
        ) / _collision_probability(shared_bits)
        family_size = _required_trials(
            _collision_probability(key_bits - shared_bits), 1 - cell_recall
        )
        shared_indices = rng.integers(n_bits, size=(n_families, shared_bits)).repeat(
            family_size, axis=0
        )
        bit_indices = np.hstack(
            [
                shared_indices,
                rng.integers(
                    n_bits, size=(len(shared_indices), key_bits - shared_bits)
                ),
            ]
        )
    is_key_bit = np.zeros((len(bit_indices), n_bits), bool)
    np.put_along_axis(is_key_bit, bit_indices, True, axis=1)
    return np.packbits(is_key_bit, axis=1).view(np.int64)


def _mask_literals(masks: np.ndarray) -> str:
    rows = ", ".join(
        f"array({', '.join(f'{word}L' for word in mask)})" for mask in masks.tolist()
    )
    return f"array({rows})"


def _masked_sketch_sql() -> str:
    return ", ".join(
        f"mask[{n}], sketch[{n}] & mask[{n}]" for n in range(_SKETCH_WORDS)
    )


def _find_anchors(sketch_bytes: np.ndarray) -> np.ndarray:
    """Compare a bucket's sketches pairwise and return each one's anchor: the lowest index in its connected component."""
    signs = (1 - 2 * np.unpackbits(sketch_bytes, axis=1).view(np.int8)).astype(
        np.float32
    )
    similar_pairs = np.flatnonzero(
        signs @ signs.T >= signs.shape[1] - 2 * _MAX_HAMMING_DISTANCE
    )
    rows, neighbours = np.divmod(similar_pairs, len(signs))
    anchors = np.arange(len(signs))
    row_offsets = rows.searchsorted(anchors)
    while (
        (min_anchors := np.minimum.reduceat(anchors[neighbours], row_offsets)) < anchors
    ).any():
        anchors = min_anchors[min_anchors]
    return anchors


def _sketch_bytes(sketches: pa.ListArray) -> np.ndarray:
    return sketches.flatten().to_numpy().view(np.uint8).reshape(len(sketches), -1)


def _build_edges(ids: np.ndarray, anchors: np.ndarray) -> ColumnBatch:
    is_linked = ids != ids[anchors]
    return {"id": ids[is_linked], "anchor": ids[anchors[is_linked]]}


def _find_bucket_edges(
    ids: np.ndarray, sketches: pa.ListArray
) -> Iterator[ColumnBatch]:
    yield _build_edges(ids, _find_anchors(_sketch_bytes(sketches)))


def _edges_by_bucket(landmarks_with_masks: DataFrame) -> DataFrame:
    """Shuffle landmarks into buckets by each table's ``mask`` and link the similar ones within each bucket.

    Skewed buckets, caused by very common sounds, are split by salting. The salt varies by table, so the parts reconnect.
    """
    entries = landmarks_with_masks.selectExpr(
        "id", "sketch", f"xxhash64({_masked_sketch_sql()}) AS bucket"
    )
    part_counts = entries.groupBy("bucket").agg(
        *to_aliased_columns(n_parts=f"count(*) div {_MAX_BUCKET_SIZE} + 1")
    )
    with_part_counts = Lookup.of(part_counts.filter("n_parts > 1")).join(
        entries, ["bucket"], "left"
    )
    salted = spread(
        with_part_counts.withColumn(
            "part", expr("pmod(xxhash64(id, bucket), n_parts)")
        ),
        "bucket",
        "part",
    )
    buckets = salted.groupBy("bucket", "part").agg(
        *to_aliased_columns(members="sort_array(collect_list(struct(id, sketch)))")
    )
    members = buckets.filter("size(members) > 1").select("members.id", "members.sketch")
    return map_rows(
        members, _find_bucket_edges, _EDGE_SCHEMA, keep=[], inputs=members.columns
    )


def _iter_cell_buckets(
    sketch_bytes: np.ndarray, mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the member indices of one table's buckets in a cell, splitting large buckets and skipping singletons."""
    mask_bytes = mask.view(np.uint8)
    keys = sketch_bytes[:, mask_bytes > 0] & mask_bytes[mask_bytes > 0]
    rng = np.random.default_rng(mask_bytes)
    order = np.lexsort(keys.T)
    for bucket in np.split(
        order, np.flatnonzero(np.diff(keys[order], axis=0).any(axis=1)) + 1
    ):
        if len(bucket) >= _MAX_BUCKET_SIZE:
            yield from np.array_split(
                rng.permutation(bucket), len(bucket) // _MAX_BUCKET_SIZE + 1
            )
        elif len(bucket) > 1:
            yield bucket


def _merged(roots: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Union each element's component with its anchor's. ``roots`` maps each element to its component's lowest index."""
    while (needs_merge := roots != roots[anchors]).any():
        root_pairs = roots[needs_merge], roots[anchors[needs_merge]]
        np.minimum.at(roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
        while ((compressed := roots[roots]) < roots).any():
            roots = compressed
    return roots


def _edges_by_cell(entries: DataFrame, families: list[np.ndarray]) -> DataFrame:
    """Shuffle landmarks by ``cell`` and merge the matches from all tables in a ``family`` into at most one edge each."""

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        ids = cell["id"].to_numpy()
        order = np.argsort(ids)
        sketch_bytes = _sketch_bytes(cell["sketch"].combine_chunks())[order]
        roots = np.arange(len(ids))
        for mask in families[cell["family"][0].as_py()]:
            anchors = np.arange(len(ids))
            for members in _iter_cell_buckets(sketch_bytes, mask):
                anchors[members] = members[_find_anchors(sketch_bytes[members])]
            roots = _merged(roots, anchors)
        return pa.table(_build_edges(ids[order], roots))

    return (
        spread(entries.select("cell", "family", "id", "sketch"), "cell")
        .groupBy("cell")
        .applyInArrow(find_cell_edges, _EDGE_SCHEMA)
    )


def _link_similar_landmarks(landmarks: DataFrame, count: int) -> DataFrame:
    """Return edges that connect similar landmarks. ``count`` is the total number of landmarks.

    Cells too large for one task fall back to a shuffle by bucket, which compares the same sketches.
    """
    masks = _key_masks(count)
    masks_sql = _mask_literals(masks)
    if count < _USUAL_CELL:
        return _edges_by_bucket(
            landmarks.selectExpr("id", "sketch", f"explode({masks_sql}) AS mask")
        )
    families = np.split(masks, _choose_family_params(count)[0])
    shared_masks_sql = _mask_literals(np.bitwise_and.reduce(families, axis=1))
    family_size = len(families[0])
    exploded = landmarks.selectExpr(
        "id", "sketch", f"posexplode({shared_masks_sql}) AS (family, mask)"
    )
    entries = exploded.selectExpr(
        "id", "sketch", "family", f"xxhash64(family, {_masked_sketch_sql()}) AS cell"
    )
    skewed_cells = Lookup.of(
        entries.groupBy("cell")
        .count()
        .filter(f"count > {_LARGEST_CELL}")
        .select("cell")
    )
    edges = _edges_by_cell(skewed_cells.join(entries, ["cell"], "left_anti"), families)
    if not skewed_cells.n_bytes:
        return edges
    family_masks = expr(
        f"explode(slice({masks_sql}, family * {family_size} + 1, {family_size}))"
    )
    return edges.union(
        _edges_by_bucket(
            skewed_cells.join(entries, ["cell"], "left_semi").withColumn(
                "mask", family_masks
            )
        )
    )


def _link_overlapping_motifs(occurrences: DataFrame) -> DataFrame:
    """Link two motifs if one follows and overlaps the other at least twice, and in most occurrences of the rarer one."""
    # Replicate occurrences near the start of a time bucket into the previous one to catch overlaps across the boundary.
    own_bucket, first_bucket = (
        floor_div(frame_sql, _STRETCH_FRAMES)
        for frame_sql in ("first", f"first - {_WINDOW_FRAMES - 1}")
    )
    replicated = occurrences.withColumn(
        "stretch", expr(f"explode(sequence({first_bucket}, {own_bucket}))")
    )
    window_spec = "PARTITION BY label, source_id, stretch ORDER BY first"
    overlap_range = f"RANGE BETWEEN 1 FOLLOWING AND {_WINDOW_FRAMES - 1} FOLLOWING"
    successors_sql = (
        f"collect_set(struct(motif, size)) OVER ({window_spec} {overlap_range}) AS next"
    )
    with_successors = replicated.selectExpr("*", successors_sql).filter(
        f"stretch = {own_bucket}"
    )
    pair_counts = (
        with_successors.withColumn("next", explode("next"))
        .groupBy("motif", "size", "next")
        .count()
    )
    return pair_counts.filter(
        "count > 1 AND 2 * count > least(size, next.size)"
    ).selectExpr("motif", "next.motif AS next")


def find_repeated_clips(
    labelled_frames: DataFrame, min_plays: int, min_landmarks: int
) -> DataFrame:
    """Return the plays of every ``clip`` that occurs at least ``min_plays`` times across series and signatures.

    A play spans frames ``first`` to ``last`` of its source and contains ``n_landmarks`` matched landmarks. Brief
    chance matches are common, so plays with fewer than ``min_landmarks`` are dropped.
    """
    blocks = frame_blocks(
        labelled_frames, LABELLED_SOURCE, _WINDOW_FRAMES - 1, with_mean=False
    )
    landmarks, metrics = checkpoint_with_metrics(
        _extract_landmarks(blocks), count="count(*)"
    )
    motifs = connected_components(
        _link_similar_landmarks(landmarks, metrics["count"])
    ).filter(f"size >= {min_plays}")
    occurrences = pin(
        landmarks.drop("sketch").join(motifs.toDF("id", "motif", "size"), "id")
    )
    clips = connected_components(_link_overlapping_motifs(occurrences)).selectExpr(
        "node AS motif", "component AS clip"
    )

    keys = ["clip", *LABELLED_SOURCE]
    spans = (
        Lookup.of(clips)
        .join(occurrences, ["motif"])
        .select(
            *keys,
            "first",
            *to_aliased_columns(
                last=f"first + {_WINDOW_FRAMES - 1}",
                bucket=floor_div("first", _STRETCH_FRAMES),
                n_landmarks="1L",
            ),
        )
    )
    partial_runs = merge_spans(
        spans, [*keys, "bucket"], _WINDOW_FRAMES, n_landmarks="sum(n_landmarks)"
    )
    plays = merge_runs_across_buckets(
        partial_runs,
        keys,
        _WINDOW_FRAMES,
        _STRETCH_FRAMES,
        n_landmarks="sum(n_landmarks)",
    )
    return plays.filter(f"n_landmarks >= {min_landmarks}")


def unknown_clips(plays: DataFrame, min_plays: int) -> DataFrame:
    """Summarise the clips that occur in multiple series but in no signature, each with a representative play.

    A play of median length is chosen to avoid fragments and back-to-back repeats. ``plays`` is read twice.
    """
    clip_stats = plays.groupBy("clip").agg(
        *to_aliased_columns(
            known="any(label = 1)",
            n_plays="count(*)",
            n_series="count(DISTINCT source_id)",
            usual_length="percentile_approx(last - first, 0.5)",
        )
    )
    unknown = Lookup.of(
        clip_stats.filter(f"NOT known AND n_plays >= {min_plays} AND n_series > 1")
    )
    order_by = "abs(last - first - usual_length), n_landmarks DESC, source_id, first"
    return first_row(unknown.join(plays, ["clip"]), ["clip"], order_by).select(
        *to_aliased_columns(
            signature_id="source_id || '@' || first",
            series_id="source_id",
            first_idx="first",
            last_idx="last",
        ),
        "n_plays",
        "n_series",
    )


def extract_signatures(frames: DataFrame, clips: DataFrame) -> DataFrame:
    """Extract the frames of each clip from ``unknown_clips`` as rows that can be appended to ``signature_frames``."""
    first_bucket, last_bucket = (
        floor_div(name, _STRETCH_FRAMES) for name in ("first_idx", "last_idx")
    )
    clip_lookup = Lookup.of(
        clips.withColumn(
            "stretch", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
        )
    )
    bucketed_frames = filter_valid_frames(frames).withColumn(
        "stretch", expr(floor_div("frame_idx", _STRETCH_FRAMES))
    )
    return (
        clip_lookup.join(bucketed_frames, ["series_id", "stretch"], hot_keys=False)
        .filter("frame_idx BETWEEN first_idx AND last_idx")
        .selectExpr("signature_id", "frame_idx - first_idx AS frame_idx", "features")
        .distinct()
    )
