"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into a few lists, and a score is the sum of one partial score per list.

1. Each candidate block reports the top entries per list among its largest-norm vectors. Their k-th highest total
   score is a safe cutoff.
2. The cutoffs are broadcast to all blocks. Vectors whose norms are too small to reach them are pruned before scoring.
   Any other score can reach its cutoff only if a partial score reaches the uniform threshold (cutoff / number of
   lists), so those partial scores are collected, and candidates whose upper bound is below the cutoff are pruned.
3. The missing partial scores of the remaining candidates are computed, and scores that reach the cutoff are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from clipwatch.functions.columns import ColumnOrName, to_aliased_columns
from clipwatch.operators.joins import broadcast_limit
from clipwatch.operators.ordering import top_rows
from clipwatch.operators.rows import ColumnBatch, map_rows
from clipwatch.session import pin, spread, stage_to_parquet

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
# Scores and bounds cannot overflow 64 bits when both vectors have squared norms below this limit.
_MAX_SAFE_SCORE = 2**60
_MIN_SCORE_SENTINEL = -(2**256)
_EXACT_DOUBLE_LIMIT = 2.0**52
_VALUES_PER_BATCH = 1 << 20
# The cutoff is computed from the top 1/N of candidates by norm.
_TOP_NORM_DIVISOR = 8
# Allows for rounding error in the norms, so that upper bounds on scores are never underestimated.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


class _VectorBlock(NamedTuple):
    """Vectors sorted by id. ``lengths`` holds their norms, and ``lists`` holds one matrix per list of dimensions."""

    ids: np.ndarray
    rows: np.ndarray
    cutoffs: np.ndarray
    lengths: np.ndarray
    lists: list[np.ndarray]

    def part(self, rows: slice | np.ndarray) -> _VectorBlock:
        return _VectorBlock(
            *(column[rows] for column in self[:-1]),
            [matrix[rows] for matrix in self.lists],
        )

    def by_length(self) -> list[tuple[_VectorBlock, bool]]:
        """Split the vectors by whether they are safe to multiply in 64 bits, returning ``(block, is_safe)`` pairs."""
        is_safe = self.lengths**2 < _MAX_SAFE_SCORE
        return [
            (self.part(is_safe == safe), safe) for safe in np.unique(is_safe).tolist()
        ]

    def in_64_bits(self) -> _VectorBlock:
        cutoffs = self.cutoffs.clip(-2 * _MAX_SAFE_SCORE, 2 * _MAX_SAFE_SCORE)
        return self._replace(
            cutoffs=cutoffs, lists=[matrix.astype(np.int64) for matrix in self.lists]
        )

    def in_unbounded_integers(self) -> _VectorBlock:
        cutoffs = self.cutoffs.astype(object)
        cutoffs[self.cutoffs == _LOWEST] = _MIN_SCORE_SENTINEL
        return self._replace(
            cutoffs=cutoffs,
            lists=[np.frompyfunc(int, 1, 1)(matrix) for matrix in self.lists],
        )


# Query indices and candidate indices within their blocks, and the total score of each pair.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


class _SearchPhase(NamedTuple):
    """Given queries and candidates, ``choose`` returns the indices of the candidates for ``search`` to score."""

    choose: Callable[[_VectorBlock, _VectorBlock], np.ndarray]
    search: Callable[[_VectorBlock, _VectorBlock], Entries]


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, as a double of any magnitude, or null if not finite."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < _EXACT_DOUBLE_LIMIT, floor(scaled)).when(
            F.abs(scaled) < np.inf, scaled
        )

    return transform(vector, quantize_component)


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    n_lists: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows with the highest inner product, or all if fewer.

    ``vectors`` has a ``vec_id`` and an integer-valued ``vector``. Returns ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``; ties go to the smaller ``vec_id``. A task holds two blocks of about ``block_rows`` vectors at a time.
    The candidates are materialized once and joined with the queries in groups small enough to broadcast.

    Rows with a null id, vector or component are excluded. Scores are exact for components of any magnitude, then
    clamped to the 64-bit range. Vectors with fewer dimensions are zero-padded. Duplicate rows are preserved: each is a
    query, and a candidate for the other. Other columns are ignored, and empty input produces empty output.
    """
    typed_df = vectors.select(
        *to_aliased_columns(vec_id="bigint(vec_id)"),
        is_query.alias("is_query"),
        "vector",
    )
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    staged_df = stage_to_parquet(
        valid_df.withColumn("row", monotonically_increasing_id())
    )
    n_rows, n_queries, width = staged_df.selectExpr(
        "count(*)", "count_if(is_query)", "max(size(vector))"
    ).first()
    n_candidate_blocks, n_query_blocks = (
        -(-max(count, 1) // block_rows) for count in (n_rows, n_queries)
    )
    no_cutoff = lit(_LOWEST)

    candidates_df = pin(
        _group_into_blocks(
            staged_df.withColumn("cutoff", no_cutoff), n_candidate_blocks
        ).toDF("block", "candidates")
    )
    blocks_per_group = max(
        broadcast_limit(staged_df) // (8 * block_rows * ((width or 0) + 8)), 1
    )

    def run_phase(queries: DataFrame, phase: _SearchPhase) -> DataFrame:
        def search_block_pair(
            query_rows: pa.Array, candidate_rows: pa.Array
        ) -> Iterator[ColumnBatch]:
            query_block, candidate_block = (
                _read_block(rows, width, n_lists)
                for rows in (query_rows, candidate_rows)
            )
            for (left, is_left_safe), (right, is_right_safe) in product(
                query_block.by_length(), candidate_block.by_length()
            ):
                convert = (
                    _VectorBlock.in_64_bits
                    if is_left_safe and is_right_safe
                    else _VectorBlock.in_unbounded_integers
                )
                yield from _search_block(convert(left), convert(right), phase, k)

        def search_query_group(first_block: int) -> DataFrame:
            last_block = min(first_block + blocks_per_group, n_query_blocks) - 1
            exploded_df = candidates_df.withColumn(
                "query_block", expr(f"explode(sequence({first_block}, {last_block}))")
            )
            block_pairs_df = exploded_df.join(
                broadcast(
                    query_blocks_df.filter(
                        f"query_block BETWEEN {first_block} AND {last_block}"
                    )
                ),
                "query_block",
            )
            schema = "row BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT"
            scores_df = map_rows(
                block_pairs_df,
                search_block_pair,
                schema,
                keep=[],
                inputs=["queries", "candidates"],
            )
            return pin(top_rows(scores_df, ["row"], "score DESC, vec_id", k))

        query_blocks_df = pin(
            _group_into_blocks(queries, n_query_blocks).toDF("query_block", "queries")
        )
        return reduce(
            DataFrame.union,
            map(search_query_group, range(0, n_query_blocks, blocks_per_group)),
        )

    queries_df = staged_df.filter("is_query")
    first_phase = _SearchPhase(
        partial(_select_largest_norms, k=k), partial(_search_top_per_list, k=k)
    )
    initial_top_k_df = run_phase(
        queries_df.withColumn("cutoff", no_cutoff), first_phase
    )
    cutoffs_df = initial_top_k_df.filter(f"rank = {k}").select("row", "score")
    with_cutoff_df = queries_df.join(cutoffs_df, "row", "left").withColumn(
        "cutoff", coalesce("score", no_cutoff)
    )
    return run_phase(
        with_cutoff_df, _SearchPhase(_filter_by_min_norm, _search_with_cutoff)
    ).select("query_id", "rank", "vec_id", "score")


def _group_into_blocks(df: DataFrame, n_blocks: int) -> DataFrame:
    partitioned_df = spread(
        df.withColumn("block", expr(f"pmod(hash(row), {n_blocks})")), "block"
    )
    return partitioned_df.groupBy("block").agg(
        expr("sort_array(collect_list(struct(vec_id, row, cutoff, vector)))")
    )


def _read_block(rows: pa.StructArray, width: int, n_lists: int) -> _VectorBlock:
    ids, row_ids, cutoffs, vectors = rows.flatten()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(rows), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    norms = np.linalg.norm(matrix.astype(float), axis=1)
    return _VectorBlock(
        ids.to_numpy(),
        row_ids.to_numpy(),
        cutoffs.to_numpy(),
        norms,
        np.array_split(matrix, n_lists, 1),
    )


def _search_block(
    queries: _VectorBlock, block: _VectorBlock, phase: _SearchPhase, k: int
) -> Iterator[ColumnBatch]:
    # Batch together queries that require a similar minimum candidate norm.
    batch_size = max(_VALUES_PER_BATCH // len(block.ids), 1)
    order = np.argsort(_min_required_norms(queries), kind="stable")
    for batch in (
        queries.part(order[start : start + batch_size])
        for start in range(0, len(order), batch_size)
    ):
        candidates = block.part(phase.choose(batch, block))
        if len(candidates.ids):
            query_idx, candidate_idx, exact_scores = phase.search(batch, candidates)
            query_idx, candidate_idx, scores = _best(
                query_idx,
                candidate_idx,
                exact_scores.clip(_LOWEST, _HIGHEST).astype(np.int64),
                k,
            )
            yield {
                "row": batch.rows[query_idx],
                "query_id": batch.ids[query_idx],
                "vec_id": candidates.ids[candidate_idx],
                "score": scores,
            }


def _min_required_norms(queries: _VectorBlock) -> np.ndarray:
    """Return the minimum norm needed to reach each query's cutoff. A score is at most the product of the two norms."""
    return (
        queries.cutoffs.astype(float)
        / np.maximum(queries.lengths, 1)
        / _ROUNDING_TOLERANCE_FACTOR
    )


def _select_largest_norms(
    queries: _VectorBlock, block: _VectorBlock, k: int
) -> np.ndarray:
    return np.sort(
        np.argsort(-block.lengths, kind="stable")[
            : max(len(block.ids) // _TOP_NORM_DIVISOR, k + 1)
        ]
    )


def _filter_by_min_norm(queries: _VectorBlock, block: _VectorBlock) -> np.ndarray:
    return np.flatnonzero(block.lengths >= _min_required_norms(queries).min())


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Multiply integer matrices exactly, using much faster double arithmetic unless a sum could lose precision."""
    left = queries.astype(float)
    right = candidates.astype(float)
    if (
        np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max()
        < _EXACT_DOUBLE_LIMIT
    ):
        return (left @ right.T).astype(np.int64)
    return queries @ candidates.T


def _search_top_per_list(queries: _VectorBlock, block: _VectorBlock, k: int) -> Entries:
    partial_scores = [
        _partial_scores(*matrices) for matrices in zip(queries.lists, block.lists)
    ]
    is_top = np.zeros(partial_scores[0].shape, bool)
    n_top = min(k + 1, len(block.ids))
    for scores in partial_scores:
        np.put_along_axis(
            is_top, np.argpartition(scores, -n_top, axis=1)[:, -n_top:], True, axis=1
        )
    query_idx, candidate_idx = np.nonzero(
        is_top & (queries.rows[:, None] != block.rows)
    )
    return (
        query_idx,
        candidate_idx,
        sum(scores[query_idx, candidate_idx] for scores in partial_scores),
    )


def _search_with_cutoff(queries: _VectorBlock, block: _VectorBlock) -> Entries:
    thresholds = -(-queries.cutoffs // len(block.lists))
    hits_by_list = []
    for matrices in zip(queries.lists, block.lists):
        scores = _partial_scores(*matrices)
        flat_idx = np.flatnonzero(scores >= thresholds[:, None])
        hits_by_list.append((flat_idx, scores.ravel()[flat_idx]))

    pairs = np.unique(np.concatenate([flat_idx for flat_idx, _ in hits_by_list]))
    query_idx, candidate_idx = np.divmod(pairs, len(block.ids))
    # An uncollected partial score is below its threshold, so use threshold - 1 as an upper bound until it is computed.
    partial_scores = np.tile(thresholds[query_idx] - 1, (len(hits_by_list), 1))
    for list_scores, (flat_idx, scores) in zip(partial_scores, hits_by_list):
        list_scores[np.searchsorted(pairs, flat_idx)] = scores
    is_viable = (partial_scores.sum(0) >= queries.cutoffs[query_idx]) & (
        queries.rows[query_idx] != block.rows[candidate_idx]
    )

    for list_scores, left, right in zip(partial_scores, queries.lists, block.lists):
        missing_idx = np.flatnonzero(is_viable & (list_scores < thresholds[query_idx]))
        for batch in np.array_split(
            missing_idx, len(missing_idx) * left.shape[1] // _VALUES_PER_BATCH + 1
        ):
            list_scores[batch] = np.einsum(
                "ij,ij->i", left[query_idx[batch]], right[candidate_idx[batch]]
            )
        is_viable &= partial_scores.sum(0) >= queries.cutoffs[query_idx]
    return (
        query_idx[is_viable],
        candidate_idx[is_viable],
        partial_scores.sum(0)[is_viable],
    )


def _best(
    query_idx: np.ndarray, candidate_idx: np.ndarray, scores: np.ndarray, k: int
) -> Entries:
    """Keep each query's top ``k`` entries in a block. No others can be in its global top ``k``, even with ties."""
    order = np.lexsort((candidate_idx, ~scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_idx], candidate_idx[top_idx], scores[top_idx]
