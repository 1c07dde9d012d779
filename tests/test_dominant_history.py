"""Tests that a user history with most co-ratings skips pair expansion without changing results."""

import random

import pytest

from alsoliked.functions import numeric
from alsoliked.functions.measures import shrunk_cosine
from alsoliked.operators import pairs, products, similarity
from alsoliked.operators.prediction import predict_slope_one
from alsoliked.operators.similarity import nearest_neighbors
from tests.support import assert_same_table, make_df


@pytest.fixture(scope="module")
def ratings(spark):
    """User 0 rates 400 of 420 items. Other ratings skew toward the lowest IDs, which win ties."""
    rng = random.Random(11)
    histories = {0: rng.sample(range(420), 400)}
    histories |= {user: rng.sample(range(25), 5) for user in range(1, 30)}
    histories |= {
        user: rng.sample(range(420), rng.randint(1, 3)) for user in range(30, 700)
    }
    values = [-1.0, 0.0, *[1.0, 2.0, 2.5, 4.0, 5.0] * 3]
    rows = [
        (user, item, rng.choice(values))
        for user in histories
        for item in histories[user]
    ]
    return make_df(spark, rows)


@pytest.fixture
def assert_unchanged(ratings, monkeypatch):
    """Assert that a transform gives the same result with and without dominant-history handling."""

    def check(transform):
        expected = transform(ratings).toArrow()
        monkeypatch.setattr(products, "MIN_DOMINANT_SIZE", 100)
        assert expected.num_rows > 0 and pairs.CoRatings(ratings).dominant_user == 0
        assert_same_table(transform(ratings).toArrow(), expected)

    return check


@pytest.mark.parametrize(
    "measure",
    [
        "cooccurrence",
        "confidence",
        "tanimoto",
        "city_block",
        "cosine",
        shrunk_cosine(3),
    ],
    ids=lambda measure: getattr(measure, "name", measure),
)
def test_neighbors_are_unchanged(assert_unchanged, measure):
    assert_unchanged(lambda ratings: nearest_neighbors(ratings, measure, 6))


@pytest.mark.parametrize("measure", ["tanimoto", "cosine"])
def test_neighbors_are_unchanged_with_rounding_ties(
    assert_unchanged, monkeypatch, measure
):
    monkeypatch.setattr(numeric, "RANKING_SCALE", 12.0)
    assert_unchanged(lambda ratings: nearest_neighbors(ratings, measure, 6))


@pytest.mark.parametrize(
    ("n_more", "measure", "min_support"),
    [
        (0, "loglikelihood", 1),
        (1, "tanimoto", 1),
        (1, "cosine", 2),
        (2, "loglikelihood", 1),
    ],
)
def test_neighbors_are_unchanged_with_large_histories(
    ratings, monkeypatch, n_more, measure, min_support
):
    for user in range(1, n_more + 1):
        items = ratings.sparkSession.range(420).where(f"pmod(hash(id, {user}), 4) > 0")
        ratings = ratings.union(
            items.selectExpr(f"-{user}L", "id", f"1D + id % {2 + user}")
        )
    expected = nearest_neighbors(ratings, measure, 6, min_support=min_support).toArrow()
    monkeypatch.setattr(products, "MIN_DOMINANT_SIZE", 100)
    monkeypatch.setattr(similarity, "_PROFILE_COST", 0)
    assert len(pairs.CoRatings(ratings).histories.large_keys()) == 1 + n_more
    actual = nearest_neighbors(ratings, measure, 6, min_support=min_support)
    assert_same_table(actual.toArrow(), expected)


VARIANTS = [("cosine_corated", 1), ("cosine", 2)]


def test_slope_one_is_unchanged_for_dominant_and_regular_users(spark, assert_unchanged):
    query_pairs = spark.range(4 * 425).selectExpr(
        "id % 4 AS user_id", "id div 4 AS item_id"
    )
    assert_unchanged(lambda ratings: predict_slope_one(query_pairs, ratings))


def test_term_count_scales_linearly_with_history_size(spark, monkeypatch):
    n_items, term_counts = 100_000, []

    def spy_reduce_rows(stripes, *args):
        term_counts.append(stripes.n_terms)
        return products.reduce_rows(stripes, *args)

    monkeypatch.setattr(pairs, "reduce_rows", spy_reduce_rows)
    dominant_ratings = spark.range(n_items).selectExpr(
        "-1L AS user_id", "id AS item_id", "1D AS rating"
    )
    regular_ratings = dominant_ratings.selectExpr(
        "item_id div 2 AS user_id", "item_id", "rating"
    )
    neighbors = nearest_neighbors(
        dominant_ratings.union(regular_ratings), "tanimoto", 3
    )
    assert sum(term_counts) < 20 * n_items
    actual = neighbors.where(f"item_id = {n_items - 1}").orderBy("rank").collect()
    assert [(row.neighbor_id, row.support) for row in actual] == [
        (n_items - 2, 2),
        (0, 1),
        (1, 1),
    ]


def test_log_likelihood_skips_pair_expansion_for_three_large_histories(
    spark, planned_terms
):
    n_items = 30_000
    items = spark.range(n_items).selectExpr("id AS item_id", "1D AS rating")
    ratings = items.selectExpr("item_id div 2 AS user_id", "*")
    for user, size in ((-1, n_items), (-2, n_items), (-3, n_items // 2)):
        ratings = ratings.union(
            items.where(f"item_id < {size}").selectExpr(f"{user}L", "*")
        )
    neighbors = nearest_neighbors(ratings, "loglikelihood", 3)
    assert sum(planned_terms) < 20 * n_items
    actual = neighbors.where("item_id = 10").orderBy("rank").collect()
    assert [(row.neighbor_id, row.support) for row in actual] == [
        (11, 4),
        (0, 3),
        (1, 3),
    ]
