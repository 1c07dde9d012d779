"""Tests for multi-probe LSH search, against a brute-force nearest-neighbor reference."""

from itertools import product

import numpy as np
import pytest

from alsoliked.llm import vector_search
from alsoliked.llm.multiprobe import (
    HashSettings,
    HashTables,
    fit_hash_family,
    perturbation_sets,
)
from alsoliked.llm.vector_search import (
    find_exact_nearest_vectors,
    find_nearest_vectors,
    recall,
)
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, score string, shard string"


def table(spark, rows):
    return make_df(spark, [(*row, "extra", "extra") for row in rows], VECTOR_SCHEMA)


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    centers = 4 * rng.normal(size=(50, 24))
    return centers[rng.integers(50, size=n)] + rng.normal(size=(n, 24))


def exact_neighbors(vectors, query_ids, k):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest = [n for n in np.argsort(distances, kind="stable") if n != query_id][:k]
        for rank, n in enumerate(nearest, 1):
            yield query_id, rank, n, pytest.approx(distances[n], rel=1e-12)


def test_perturbations_cover_every_neighboring_bucket_nearest_first():
    perturbations = perturbation_sets(3, 100)
    offsets = perturbations[:, :3] - perturbations[:, :2:-1]
    assert sorted(map(tuple, offsets)) == list(product((-1, 0, 1), repeat=3))
    assert offsets[:3].tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0]]


def test_probing_returns_few_candidates_for_clustered_vectors():
    vectors = make_clustered_vectors(5000)
    tables = HashTables(vectors, fit_hash_family(vectors, 10, HashSettings()))
    assert np.mean(
        [len(tables.candidates(query)) for query in vectors[-50:]]
    ) < 0.05 * len(vectors)


def test_recall_is_high_across_shards_and_blocks_with_skewed_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "VALUES_PER_PART", 15_000)
    vectors = make_clustered_vectors(1500)
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.where("vec_id % 5 = 0")
    exact_df = find_exact_nearest_vectors(vectors_df, queries_df)
    approx_df = find_nearest_vectors(
        vectors_df, queries_df, settings=HashSettings(sample_size=1000)
    )

    assert collect_sorted(exact_df) == list(
        exact_neighbors(vectors, range(0, 1500, 5), 10)
    )
    assert recall(approx_df, exact_df) >= 0.95
    for query_id, _, neighbor_id, score in collect_sorted(approx_df):
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[neighbor_id]), rel=1e-12
        )


def test_falls_back_to_exact_search_with_too_few_candidates(spark):
    vectors = make_clustered_vectors(60)
    vectors_df = table(spark, enumerate(vectors.tolist()))
    low_recall_settings = HashSettings(
        n_tables=1, n_projections=40, n_probes=1, target_recall=0
    )
    neighbors_df = find_nearest_vectors(
        vectors_df, vectors_df.where("vec_id < 5"), settings=low_recall_settings
    )
    assert collect_sorted(neighbors_df) == list(exact_neighbors(vectors, range(5), 10))


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(0, [1.0, 0.0]), (5, [1.0, 2.0]), (3, [1.0, -2.0]), (3, [1.0, -2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    neighbors_df = find_nearest_vectors(
        vectors_df, vectors_df.where("vec_id NOT IN (3, 5)")
    )
    assert collect_sorted(neighbors_df) == [(0, 1, 3, 2.0), (0, 2, 5, 2.0)]
