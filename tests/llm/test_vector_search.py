"""Tests for top-k vector search against a brute-force, all-pairs reference."""

import math

import numpy as np
import pytest

from muster.llm.kernels.block_max import BlockIndex, order_by_similarity
from muster.llm.queries import nearest_vectors
from muster.llm.vector_search import build_index, quantize, search
from tests.llm.corpora import create_df
from tests.support.executions import executed_steps
from tests.support.results import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>, segment string"


def brute_force_top_k(rows, k):
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and abs(x) < 1e6 for x in vector)
    ]
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def run_search(spark, rows, k):
    vectors_df = quantize(create_df(spark, rows, SCHEMA))
    index = build_index(vectors_df, block_size=4, segment_size=100)
    return search(index, vectors_df.where("vec_id % 10 = 0"), k, batch_size=15)


def test_handles_ties_duplicates_and_edge_case_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 6))
    rows = [
        (n, (centroids[n % 12] + rng.normal(0, 0.05, 6)).tolist()) for n in range(200)
    ]
    rows += [(n, centroids[0].tolist()) for n in range(200, 300)]
    rows += [
        (300, None),
        (310, [1.0, None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (340, [1e30]),
    ]
    rows += [
        (350, []),
        (360, [0.0] * 6),
        (-10, [0.5] * 9),
        (None, [9.0]),
        (370, [9e5]),
        rows[10],
    ]
    assert_rows_equal(run_search(spark, rows, 10), brute_force_top_k(rows, 10))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [-0.3]), (1, [])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert_rows_equal(run_search(spark, rows, 10), brute_force_top_k(rows, 10))


@pytest.mark.parametrize("n_copies", [0, 2])
def test_index_and_queries_share_one_scan_of_edge_case_embeddings(
    spark, tmp_path, n_copies
):
    rows = [
        (0, [1.0, 0.5]),
        (1, [0.25]),
        (100, []),
        (200, None),
        (300, [None]),
        (None, [9.0]),
    ]
    rows *= n_copies
    create_df(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")

    with executed_steps(spark) as operators:
        assert_rows_equal(
            nearest_vectors(spark, str(tmp_path)), brute_force_top_k(rows, 10)
        )
    assert (
        sum(
            "FileScan" in description and "embedding#" in description
            for description, _ in operators
        )
        == 1
    )


def test_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (40, 16))[np.arange(4_000) % 40]
    vectors += rng.integers(-5, 5, vectors.shape)
    vectors = vectors[order_by_similarity(vectors, 8)]
    blocks = vectors.reshape(500, 8, 16)
    block_bounds = np.hstack([blocks.max(axis=1), blocks.min(axis=1)])
    index = BlockIndex(np.arange(4_000), np.arange(0, 4_001, 8), vectors, block_bounds)
    _, scores = index.top(vectors[0], own_id=0, k=10)
    assert scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:10]
    assert index.n_blocks_scored < 100


def build_block_index(ids, vectors):
    order = order_by_similarity(vectors, 8)
    starts = np.arange(0, len(order), 8)
    block_bounds = [
        ufunc.reduceat(vectors[order], starts) for ufunc in (np.maximum, np.minimum)
    ]
    offsets = np.append(starts, len(order))
    return BlockIndex(ids[order], offsets, vectors[order], np.hstack(block_bounds))


def assert_top_k_matches_brute_force(index, queries, query_ids, k):
    expected = [
        sorted(zip(-(index.weights[is_candidate] @ query), index.ids[is_candidate]))[:k]
        for query, is_candidate in zip(queries, index.ids != query_ids[:, None])
    ]
    ids, scores = index.top(queries, query_ids, k)
    assert list(zip(-scores, ids)) == [hit for hits in expected for hit in hits]
    assert index.n_hits(query_ids, k).tolist() == [len(hits) for hits in expected]


@pytest.mark.parametrize(
    "centre", [0, 2**11 - 2, 2**11 + 2, 47_453_000, 47_454_000, 1_500_000_000]
)
def test_batch_search_scores_are_exact_near_float_precision_limits(centre):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-1, 2, (700, 4)) + centre * rng.choice([-1, 1], (700, 1))
    ids = 2**62 + rng.permutation(700)
    assert_top_k_matches_brute_force(
        build_block_index(ids, vectors), vectors[:300], ids[:300], k=10
    )


@pytest.mark.parametrize("k", [1, 10, 1_000])
@pytest.mark.parametrize("width", [0, 3])
def test_batch_search_handles_duplicate_ids_and_zero_vectors(k, width):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (600, width)) * rng.integers(0, 2, (600, 1))
    ids = np.minimum(np.arange(600), 5)
    assert_top_k_matches_brute_force(
        build_block_index(ids, vectors), vectors[:20], ids[:20], k
    )


def test_batch_search_prunes_most_blocks():
    rng = np.random.default_rng(1)
    ids = np.arange(4_000)
    vectors = rng.integers(-500, 500, (40, 16))[ids % 40] + rng.integers(
        -5, 5, (4_000, 16)
    )
    index = build_block_index(ids, vectors)
    assert_top_k_matches_brute_force(index, vectors[:80], ids[:80], k=10)
    assert index.n_blocks_scored < 80 * 100
