"""Tests that discovery's shuffle volume per landmark stays constant as hash tables are added. Sketches are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from clipwatch.operators import repeats
from tests.compare import collect_rows

N_PAIRS = 1000


@pytest.fixture
def pairs(spark, monkeypatch):
    """Create landmark pairs just within the link distance, with cell and bucket counts typical of millions of landmarks."""
    monkeypatch.setattr(repeats, "_USUAL_BUCKET", 1)
    monkeypatch.setattr(repeats, "_USUAL_CELL", 64, raising=False)
    rng = np.random.default_rng(1)
    bits = rng.random((N_PAIRS, 512)) < 0.5
    flipped_bits = rng.permuted(np.tile(np.arange(512) < 90, (N_PAIRS, 1)), axis=1)
    sketches = np.packbits(np.vstack([bits, bits ^ flipped_bits]), axis=1).view(
        np.int64
    )
    return spark.createDataFrame(
        pa.table({"id": np.arange(2 * N_PAIRS), "sketch": sketches.tolist()})
    )


def collect_similar_pairs(landmarks_df):
    return set(collect_rows(repeats._link_similar_landmarks(landmarks_df, 2 * N_PAIRS)))


def test_links_similar_pairs_with_12_shuffled_rows_per_landmark(pairs, monkeypatch):
    original_spread = repeats.spread
    shuffled_row_counts = []
    monkeypatch.setattr(
        repeats,
        "spread",
        lambda df, *keys: shuffled_row_counts.append(df.count())
        or original_spread(df, *keys),
    )
    links = collect_similar_pairs(pairs)
    assert (
        links <= {(n + N_PAIRS, n) for n in range(N_PAIRS)}
        and len(links) >= 0.93 * N_PAIRS
    )
    assert sum(shuffled_row_counts) == 12 * 2 * N_PAIRS


def test_oversized_cells_produce_same_links(pairs, monkeypatch):
    links = collect_similar_pairs(pairs)
    monkeypatch.setattr(repeats, "_LARGEST_CELL", 62)
    assert collect_similar_pairs(pairs) == links


def test_large_bucket_chunks_are_merged_within_their_cell(pairs):
    duplicates_df = pairs.withColumn("sketch", expr("array_repeat(7L, 8)"))
    assert collect_similar_pairs(duplicates_df) == {
        (n, 0) for n in range(1, 2 * N_PAIRS)
    }
