"""Test cross-polytope LSH nearest-neighbour search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from furrow.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from furrow.llm.neighbours import SearchSettings, VectorIndex
from furrow.llm.queries.search import nearest_neighbours
from tests.support import make_df, collect_sorted, sample_tables_path

SCHEMA = "vec_id long, embedding array<double>, score string, buckets string"


def vector_table(spark, rows):
    return make_df(
        spark, SCHEMA, [(*row, "extra", "extra") for row in rows]
    ).repartition(3)


def check_and_compute_recall(neighbours_df, vectors, query_ids, k):
    """Validate the ranks and scores, and return recall@k."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in collect_sorted(neighbours_df):
        results_by_query[query_id].append((-score, vec_id))
        assert rank == len(results_by_query[query_id]) and vec_id != query_id
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)
    assert list(results_by_query) == list(query_ids)
    for query_id, results in results_by_query.items():
        assert results == sorted(set(results)) and len(results) == k
        scores = np.delete(vectors @ vectors[query_id], query_id)
        hits += sum(
            -neg_score >= np.sort(scores)[-k] - 1e-12 for neg_score, _ in results
        )
    return hits / (k * len(results_by_query))


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probes_expand_from_own_bucket_to_all_buckets():
    hasher = CrossPolytopeHash.draw(dimension=6, tables=3, bits=6, seed=1)
    vectors = np.random.default_rng(1).normal(size=(50, 6))
    assert (hasher.probes(vectors, 1) == hasher.buckets(vectors * 1e200)).all()
    assert (hasher.probes(vectors, 99) == np.arange(3 * 64)).all()


def test_clustered_data_needs_few_probes_despite_varying_norms_and_skew(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 3000)] + rng.normal(0, 0.2, (3000, 24))
    vectors *= rng.uniform(0.8, 1.2, (3000, 1))
    vectors[2000:2500] = vectors[1]
    vectors[2500:] = vectors[1] + rng.normal(0, 1e-3, (500, 24))
    vectors_df = vector_table(spark, enumerate(vectors.tolist()))
    settings = SearchSettings(
        bucket_rows=16, sample_queries=60, block_components=24 * 256
    )
    result = VectorIndex.build(vectors_df, settings).search(
        vectors_df.where("vec_id % 20 = 0"), k=10
    )
    assert result.probes <= 16 and result.sample_recall >= 0.96
    assert (
        check_and_compute_recall(result.neighbours, vectors, range(0, 3000, 20), 10)
        >= 0.9
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (1, [-1.0, -4.0]),
    ]
    excluded_rows = [
        (1, [9.0, 9.0]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = vector_table(spark, valid_rows + excluded_rows)
    result = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id > 9"), k=20
    )
    assert collect_sorted(result.neighbours) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -5.0),
    ]


def test_duplicate_vectors_return_lowest_ids_excluding_self(spark):
    vectors_df = vector_table(
        spark, [*((n, [2.0, 0.0]) for n in range(30)), (30, [1.0, 0.0])]
    )
    result = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id IN (0, 29, 30)"), k=2
    )
    pairs = collect_sorted(result.neighbours, "query_id", "vec_id")
    assert pairs == [(0, 1), (0, 2), (29, 0), (29, 1), (30, 0), (30, 1)]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = vector_table(spark, [])
    assert VectorIndex.build(empty_df).search(empty_df, k=3).neighbours.collect() == []


def test_job_meets_recall_target_on_sample_data(spark):
    data_dir = sample_tables_path("sf0.1")
    rows = collect_sorted(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = np.array([embedding for _, embedding in rows])
    assert (
        check_and_compute_recall(
            nearest_neighbours(spark, data_dir), vectors, range(0, len(rows), 20), 20
        )
        >= 0.9
    )
