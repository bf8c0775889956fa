import pytest

from clipwatch.llm.documents import join_decisions, key_columns
from clipwatch.operators.joins import BROADCAST_LIMIT_SETTING
from clipwatch.session import settings
from tests.llm.corpus import to_multiset

LARGE_INPUT_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.mark.parametrize("how, n_rows", [("left", 200_000), ("left_anti", 199_990)])
def test_skewed_join_key_is_split_across_partitions(spark, how, n_rows):
    docs_df = spark.range(0, 200_000, 1, 16).selectExpr(
        "least(id, 100) AS doc_id", "'the same text' AS text"
    )
    decisions_df = docs_df.filter("doc_id < 10").select(*key_columns())
    with settings(spark, LARGE_INPUT_CONF):
        rows_per_partition = to_multiset(
            join_decisions(docs_df, decisions_df, how).selectExpr(
                "spark_partition_id()"
            )
        )
    assert (
        rows_per_partition.total() == n_rows
        and max(rows_per_partition.values()) < n_rows / 4
    )
