import math
import random

import duckdb
import pytest
from pyspark.sql.functions import col, lit

from clipwatch.llm import top_k
from clipwatch.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from clipwatch.llm.top_k import exact_top_k, quantize
from tests.llm.corpus import to_multiset

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def clamped_dot_product(left, right):
    return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)


def reference_top_k(rows, k):
    for i, (query_id, vector) in enumerate(rows):
        if query_id % 5 == 0:
            candidates = rows[:i] + rows[i + 1 :]
            scored = sorted(
                (-clamped_dot_product(vector, candidate), vec_id)
                for vec_id, candidate in candidates
            )
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scored[:k], start=1)
            )


def search(spark, rows, k, **options):
    conflicting_columns = {
        name: lit(name)
        for name in ("row", "score", "rank", "cutoff", "block", "is_query")
    }
    vectors = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    return exact_top_k(vectors, col("vec_id") % 5 == 0, k, **options)


@pytest.mark.parametrize("n_lists", [1, 3])
def test_ties_duplicates_and_edge_case_vectors_across_blocks(
    spark, either_join, n_lists
):
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.randint(-4, 4) for _ in range(7)]) for vec_id in range(-50, 200)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(200, 320)]
    rows += [
        (400, [0] * 7),
        (405, []),
        (410, [3, -2]),
        *[(415, [1] * 7)] * 2,
        (420, [2**29 + 1]),
        (425, [2**29 + 3]),
    ]
    rows += [
        (430, [2**40]),
        (435, [2**55 + 1, -(2**55)]),
        (436, [2**55, 2**55]),
        (437, [-(2**62), 5]),
    ]
    invalid_rows = [(500, None), (505, [1, None]), (None, [9] * 7)]
    assert to_multiset(
        search(spark, rows + invalid_rows, 6, n_lists=n_lists, block_rows=40)
    ) == to_multiset(reference_top_k(rows, 6))


def test_fewer_candidates_than_k_and_negative_scores(spark):
    rows = [(0, [5, 5]), (1, [-1, -9]), (2, [-9, -2])]
    assert (
        to_multiset(search(spark, rows, 20))
        == to_multiset(search(spark, rows, 2))
        == to_multiset([(0, 1, 1, -50), (0, 2, 2, -55)])
    )


def test_large_terms_cancel_exactly_and_scores_saturate_at_int64_limits(spark):
    rows = [
        (0, [2**62, 2**62, 1]),
        (1, [-8, 0]),
        (2, [-4, 0]),
        (3, [2**62, -(2**62), 7]),
        (4, [9, 0]),
    ]
    assert to_multiset(search(spark, rows, 3, n_lists=4)) == to_multiset(
        [(0, 1, 4, 2**63 - 1), (0, 2, 3, 7), (0, 3, 1, -(2**63))]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (2, [1])]])
def test_empty_input_no_candidates_or_no_queries(spark, rows):
    assert search(spark, rows, 3).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.02, -0.001, math.nan, -math.inf, None, 2.0**127],)], "x ARRAY<FLOAT>"
    )
    assert df.select(quantize("x", 64)).first()[0] == [
        1,
        -1,
        None,
        None,
        None,
        2.0**133,
    ]


def test_vectors_with_large_finite_components_are_included(spark, tmp_path):
    rows = [
        (0, [0.0, 1.0]),
        (1, [1e18, 2.0]),
        (2, [-3e38, 1.5]),
        (3, [1.0, 1.0]),
        (4, [math.inf, 9.0]),
    ]
    spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_multiset(nearest_embeddings(spark, str(tmp_path))) == to_multiset(
        [(0, 1, 1, 8192), (0, 2, 2, 6144), (0, 3, 3, 4096)]
    )


def test_cutoff_prunes_most_multiplications_when_norms_differ(spark, monkeypatch):
    def partial_scores_spy(queries, candidates):
        n_products.add(len(queries) * candidates.size)
        return original_partial_scores(queries, candidates)

    original_partial_scores = top_k._partial_scores
    n_products = spark.sparkContext.accumulator(0)
    rng = random.Random(0)
    monkeypatch.setattr(top_k, "_partial_scores", partial_scores_spy)
    rows = [
        (vec_id, [round(rng.gauss(0, 1.007**vec_id)) for _ in range(8)])
        for vec_id in range(1000)
    ]
    assert to_multiset(search(spark, rows, 5, block_rows=250)) == to_multiset(
        reference_top_k(rows, 5)
    )
    assert 0 < n_products.value < 0.5 * 200 * 1000 * 8


def test_job_matches_reference(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/embeddings.parquet").create_view("embeddings")
        assert to_multiset(nearest_embeddings(spark, sample_data)) == to_multiset(
            conn.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
        )
