"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from clipwatch.functions.columns import to_aliased_columns
from clipwatch.operators.joins import Lookup, with_group_aggregates
from clipwatch.session import stage_to_parquet

_NODES_PER_CHUNK = 200_000


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component`` (the minimum node) and component ``size``."""
    labels_df = find_component_representatives(edge_list_df)
    return with_group_aggregates(
        labels_df, ["leader"], "node", component="min(node)", size="sum(1)"
    ).drop("leader")


def find_component_representatives(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to a ``leader``, an arbitrary representative of its component.

    Each iteration replaces every node with the lowest-hash node that any task finds it connected to. This shrinks
    any graph by a constant factor on average, so even a long chain takes a logarithmic number of iterations.
    """
    # Stage to Parquet: with checkpoints, join size estimates would multiply across iterations until planning stalls.
    edges_df = stage_to_parquet(edge_list_df.toDF("a", "b").distinct())
    leader_mappings = []
    while not leader_mappings or not edges_df.isEmpty():
        stars_df = stage_to_parquet(
            _contract_local_components(edges_df, seed=len(leader_mappings))
        )
        leaders_df = stage_to_parquet(
            stars_df.groupBy("node").agg(
                *to_aliased_columns(
                    leader=f"min_by(centre, xxhash64(centre, {len(leader_mappings)}))"
                )
            )
        )
        # A node belongs to one star graph per chunk, so only ``centre`` can be a skewed join key.
        leader_centres_df = (
            stars_df.join(leaders_df, "node").select("leader", "centre").distinct()
        )
        joined_df = (
            Lookup.of(leaders_df.toDF("centre", "other"))
            .join(leader_centres_df, ["centre"])
            .where("leader != other")
        )
        edges_df = stage_to_parquet(
            joined_df.selectExpr(
                "least(leader, other) AS a", "greatest(leader, other) AS b"
            ).distinct()
        )
        leader_mappings.append(leaders_df)

    labels_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        joined_df = Lookup.of(labels_df.toDF("leader", "final")).join(
            mapping_df, ["leader"], "left"
        )
        labels_df = stage_to_parquet(
            joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    return labels_df


def _contract_local_components(edges_df: DataFrame, seed: int) -> DataFrame:
    """Run union-find on each chunk of edges, linking every ``node`` to the root (``centre``) of its local component."""
    schema = edges_df.toDF("node", "centre").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        def flush() -> pa.RecordBatch:
            columns = [
                [node for _, node in parents],
                [find_root(hashed_node)[1] for hashed_node in parents],
            ]
            parents.clear()
            return pa.record_batch(columns, schema=arrow_schema)

        for batch in batches:
            a, b, hash_a, hash_b = (column.to_pylist() for column in batch.columns)
            for node_a, node_b in zip(zip(hash_a, a), zip(hash_b, b)):
                lower_root, higher_root = sorted((find_root(node_a), find_root(node_b)))
                parents[higher_root] = lower_root
            if len(parents) >= _NODES_PER_CHUNK:
                yield flush()
        yield flush()

    return edges_df.selectExpr(
        "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
    ).mapInArrow(contract_partition, schema)
