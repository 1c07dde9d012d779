"""Tests for similarity measures and nearest neighbors against independently computed values."""

import numpy as np
import pytest

from alsoliked.functions.measures import sql_measure
from alsoliked.operators.similarity import (
    item_similarities,
    nearest_neighbors,
    neighbor_pairs,
    neighbor_variants,
)
from tests.support import make_df, collect_as_dict, collect_sorted

PAIRS = [(10, 20), (10, 30), (10, 50), (20, 50), (30, 50)]
EXPECTED = {
    "cooccurrence": [2, 2, 1, 2, 2],
    "cosine_corated": [0.996241, 0.990830, 1, 0.964764, 0.722991],
    "cosine": [0.659028, 0.448653, 0.121046, 0.801193, 0.583187],
    "pearson": [-0.160128, 0.738704, -0.160128, 1, -0.489898],
    "tanimoto": [0.5, 0.4, 0.25, 0.666667, 0.5],
    "loglikelihood": [0.404619, 0, 0, 0.792492, 0.676689],
    "city_block": [0.333333, 0.25, 0.25, 0.5, 0.333333],
    "euclidean": [0.166667, 0.118581, 0.114338, 0.231662, 0.139185],
}


def values(similarities):
    return collect_as_dict(similarities, "item_a", "item_b", "similarity")


@pytest.mark.parametrize("measure", EXPECTED)
def test_built_in_measures(example, measure):
    actual = values(item_similarities(example, measure))
    assert len(actual) == 10
    assert [actual[pair] for pair in PAIRS] == pytest.approx(
        EXPECTED[measure], abs=1e-6
    )


def test_supports_custom_measures(example):
    def lift(pair):
        return pair.support * pair.n_users / (pair.count_a * pair.count_b)

    assert values(item_similarities(example, lift))[20, 50] == 2
    custom_sql_measure = sql_measure("total_a - sum_x + 100 * (total_b - sum_y)")
    assert values(item_similarities(example, custom_sql_measure))[10, 20] == 401


def test_rejects_unknown_measure(example):
    with pytest.raises(ValueError, match="unknown similarity measure 'cosinus'"):
        item_similarities(example, "cosinus")


def test_threshold_is_inclusive(example):
    filtered = values(item_similarities(example, "tanimoto", threshold=0.5))
    assert sorted(filtered.values()) == pytest.approx([0.5, 0.5, 0.5, 0.5, 2 / 3])


def test_similarity_is_zero_for_constant_or_zero_ratings(spark):
    rows = [(user, 1, 0.1) for user in range(3)] + [
        (user, 2, float(user)) for user in range(2)
    ]
    ratings = make_df(spark, [*rows, (1, 3, 0.0)])
    assert values(item_similarities(ratings, "pearson"))[1, 2] == 0
    assert values(item_similarities(ratings, "cosine_corated"))[1, 3] == 0


def test_neighbor_lists_can_be_asymmetric(example):
    neighbors = nearest_neighbors(example, "cosine_corated", 2)
    expected = {10: (50, 20), 20: (10, 50), 30: (10, 20), 40: (50, 20), 50: (10, 40)}
    assert collect_as_dict(neighbors, "item_id", "rank", "neighbor_id") == {
        (item, rank): neighbor
        for item in expected
        for rank, neighbor in enumerate(expected[item], 1)
    }
    undirected_pairs = {
        tuple(sorted((item, neighbor)))
        for item in expected
        for neighbor in expected[item]
    }
    assert set(values(neighbor_pairs(neighbors))) == undirected_pairs


def test_asymmetric_measure_is_correct_in_both_directions(example):
    neighbors = nearest_neighbors(example, "confidence", 9, min_support=2)
    confidences = collect_as_dict(neighbors, "item_id", "neighbor_id", "similarity")
    assert (confidences[50, 30], confidences[30, 50]) == (1, 0.5)


def test_variants_equal_separately_built_models(example):
    variants = [("cosine", 1), ("pearson", 2), ("tanimoto", 2)]
    assert collect_sorted(neighbor_variants(example, variants, 2)) == [
        pytest.approx((variant_index, *row))
        for variant_index, (measure, min_support) in enumerate(variants)
        for row in collect_sorted(
            nearest_neighbors(example, measure, 2, min_support=min_support)
        )
    ]


@pytest.mark.parametrize("factor", [1e80, 1e-90, 1e160, 1e-200])
def test_cosine_is_scale_invariant(example, factor):
    def compute_cosines(ratings):
        return collect_as_dict(
            item_similarities(ratings, "cosine"), "item_a", "item_b", "similarity"
        )

    scaled = example.withColumn("rating", example.rating * factor)
    assert compute_cosines(scaled) == pytest.approx(compute_cosines(example), rel=1e-12)
