"""Tests that grid partitioning of item groups gives the same results as shuffling co-ratings."""

import pytest

from alsoliked import joins
from alsoliked.operators import grid, pairs, prediction, products
from alsoliked.operators.similarity import item_similarities
from alsoliked.sources.scratch import materialize
from tests.support import assert_same_table, make_df


@pytest.fixture(scope="module")
def ratings(skewed):
    return materialize(skewed)


@pytest.fixture
def assert_same_in_grid(monkeypatch):
    """Assert that the grid strategy matches the stripes strategy without building any stripes."""

    def check(compute):
        expected_tables = [df.toArrow() for df in compute()]
        monkeypatch.setattr(products, "MIN_TERMS_FOR_BLOCKS", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        monkeypatch.setattr(pairs, "self_stripes", None)
        for df, expected in zip(compute(), expected_tables, strict=True):
            assert_same_table(df.toArrow(), expected)
        assert expected_tables[0].num_rows > 0

    return check


def test_grid_pair_statistics_with_user_filtering(
    ratings, monkeypatch, assert_same_in_grid
):
    monkeypatch.setattr(grid, "MAX_UNFILTERED_GROUPS", 0)
    string_id_ratings = ratings.selectExpr(
        "string(user_id) AS user_id", "string(item_id) AS item_id", "rating"
    )
    assert_same_in_grid(lambda: [pairs.pair_statistics(string_id_ratings, 2)])


@pytest.fixture(scope="module")
def asked(spark, ratings):
    """Return user-item pairs to predict: rated, unrated, and with unknown or null IDs."""
    regular_pairs = ratings.selectExpr(
        "user_id", "explode(array(item_id, item_id + 1)) AS item_id"
    )
    edge_cases = make_df(
        spark,
        [(-5, 1), (1, -5), (None, 1), (1, None)],
        "user_id bigint, item_id bigint",
    )
    return materialize(regular_pairs.union(edge_cases).distinct())


def test_grid_slope_one_predictions_match_stripes(ratings, asked, assert_same_in_grid):
    assert_same_in_grid(lambda: [prediction.predict_slope_one(asked, ratings)])


def test_grid_mean_centered_predictions_match_stripes(
    ratings, asked, assert_same_in_grid
):
    assert_same_in_grid(lambda: [prediction.predict_mean_centered(asked, ratings)])


def test_grid_pearson_correlations_match_stripes(ratings, assert_same_in_grid):
    assert_same_in_grid(lambda: [item_similarities(ratings, "pearson")])
