import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from clipwatch.llm.batches import RaggedArray
from clipwatch.llm.queries import near_duplicate_groups
from clipwatch.llm.simhash import (
    find_pairs_within_radius,
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    make_prose,
    read_parquet_rows,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_near_duplicate_pairs(fingerprints):
    return [
        pair
        for pair in combinations(sorted(set(fingerprints)), 2)
        if distance(*pair) <= 2
    ]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def reference_component_rows(rows):
    """Yield each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_hash in zip(rows, fingerprints)
            if other_hash in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_fingerprint_cluster(seed, size, n_bits=64):
    """Return distinct signed fingerprints within Hamming distance 4 of a random centre."""
    rng = random.Random(seed)
    centre = rng.getrandbits(64)
    flip_masks = (
        sum(1 << 63 - bit for bit in rng.sample(range(n_bits), rng.randint(0, 4)))
        for _ in range(size)
    )
    return sorted({(centre ^ mask) - 2**63 for mask in flip_masks})


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_pairs_within_radius_match_brute_force(radius):
    buckets = RaggedArray.of_lists(
        [make_fingerprint_cluster(size, size) * 2 for size in (1, 3, 32, 150, 2, 64)],
        np.int64,
    )
    fingerprints = buckets.values.tolist()
    bucket_ids = buckets.owners
    actual = [
        pair
        for left, right in find_pairs_within_radius(buckets, radius)
        for pair in zip(left, right)
    ]
    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if bucket_ids[a] == bucket_ids[b]
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in candidate_pairs
        if distance(fingerprints[a], fingerprints[b]) <= radius
    ]


def test_oversized_buckets_are_split_without_losing_edges(spark, either_join):
    fingerprints = sorted(
        make_fingerprint_cluster(1, 500) + make_fingerprint_cluster(2, 300, n_bits=12)
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint BIGINT"), 2, max_bucket=16
    )
    assert set(to_multiset(edges)) == set(find_near_duplicate_pairs(fingerprints))


def test_star_edges_sparsify_dense_clusters_and_preserve_components(spark):
    fingerprints = make_fingerprint_cluster(3, 400) + make_fingerprint_cluster(
        4, 3000, n_bits=12
    )
    edges = find_near_duplicate_edges(
        spark.createDataFrame(zip(fingerprints), "fingerprint BIGINT"), 2, as_stars=True
    ).collect()
    assert (
        len(edges)
        < 3 * len(fingerprints)
        < len(find_near_duplicate_pairs(fingerprints))
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_edge_case_rows_with_exact_and_transitive_duplicates(spark, either_join):
    words = make_prose(5, 1500).split()
    sliding_window_rows = [
        (100 + step, " ".join(words[2 * step : 2 * step + 1000])) for step in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *sliding_window_rows,
        *((doc_id, make_prose(6, 30)) for doc_id in range(500, 800)),
    ]
    expected = list(reference_component_rows(rows))
    docs = documents(spark, rows)
    fingerprints = {doc_id: fingerprint for doc_id, fingerprint, _ in expected}
    assert any(
        distance(fingerprint, fingerprints[min_id]) > 2
        for doc_id, fingerprint, min_id in expected
        if doc_id
    )

    actual = simhash_components(docs).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, min_id) for doc_id, fingerprint, min_id in actual
    ) == to_multiset(expected)
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    # Two unrelated texts share ID 41, so it is the minimum ID of two components.
    assert to_multiset(deduped.select("doc_id")) == to_multiset(
        zip([*{min_id for *_, min_id in expected}, 41])
    )
    assert to_multiset(deduped) <= to_multiset(docs)


def test_empty_input(no_docs):
    assert (
        simhash_components(no_docs).collect()
        == drop_near_duplicates(no_docs).collect()
        == []
    )


def test_job_matches_reference(spark, sample_data):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_component_rows(
            read_parquet_rows(sample_data)
        )
    ]
    assert to_multiset(near_duplicate_groups(spark, sample_data)) == to_multiset(
        expected
    )
