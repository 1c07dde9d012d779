"""Tests that large matrix products keep one slice of terms on disk without changing results."""

import re

import pytest

from alsoliked.functions.measures import ARRAY_FORMULAS
from alsoliked.functions.scores import (
    signed_weighted_mean,
    similarity_sum,
    weighted_mean,
)
from alsoliked.operators import products
from alsoliked.operators.graph import compute_random_walk_scores
from alsoliked.operators.groups import lookup_join
from alsoliked.operators.recommend import top_users_per_item, recommend, top_items
from alsoliked.operators.similarity import nearest_neighbors, neighbor_variants
from alsoliked.rules import Rules
from alsoliked.sources.scratch import materialize, materialize_parts
from tests.support import assert_same_table, executed_plan, make_df


@pytest.fixture(scope="module")
def ratings(skewed):
    return materialize(skewed)


@pytest.fixture(scope="module")
def neighbors(ratings):
    return materialize(nearest_neighbors(ratings, "tanimoto", 5))


@pytest.fixture
def assert_sliced(monkeypatch, planned_terms):
    """Assert that a result is unchanged when slices are capped at half of the largest product."""

    def check(compute):
        expected, parts = compute().toArrow(), []

        def spy_materialize_parts(spark, job):
            return materialize_parts(
                spark, lambda: (parts.append(df) or df for df in job())
            )

        monkeypatch.setattr(products, "materialize_parts", spy_materialize_parts)
        monkeypatch.setattr(products, "TERMS_PER_SLICE", max(planned_terms) / 2)
        assert_same_table(compute().toArrow(), expected)
        assert expected.num_rows > 0 and len(parts) >= 2

    return check


def test_top_users_per_item_does_not_shuffle_after_explode(ratings, neighbors):
    plan = executed_plan(
        top_users_per_item(ratings, neighbors, ratings, 3, weighted_mean)
    )
    assert "Exchange" not in plan[: plan.index("Generate posexplode")]


def test_slicing_supports_multiple_measures(ratings, assert_sliced):
    assert_sliced(
        lambda: neighbor_variants(ratings, [("tanimoto", 1), ("cosine", 2)], 5)
    )


def test_slicing_supports_user_filter(ratings, neighbors, assert_sliced):
    rules = Rules(users=ratings.where("user_id % 2 = 0"))
    assert_sliced(lambda: recommend(ratings, neighbors, 3, rules=rules))


def test_partition_count_scales_with_ratings_for_small_model(spark, monkeypatch):
    for limit_name in (
        "MIN_TERMS_PER_TASK",
        "SUMMED_TERMS_PER_TASK",
        "JOINED_ROWS_PER_TASK",
    ):
        monkeypatch.setattr(products, limit_name, 100)
    history = materialize(make_df(spark, [(user, user, 3.0) for user in range(1000)]))
    model = make_df(
        spark, [(1, 2, 0.5)], "item_id bigint, neighbor_id bigint, similarity double"
    )
    plan = executed_plan(recommend(history, materialize(model)))
    partition_counts = re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)
    assert min(map(int, partition_counts)) >= 10


def test_random_walk_scores_are_aggregated_and_ranked_without_shuffle(
    ratings, neighbors
):
    plan = executed_plan(top_items(compute_random_walk_scores(ratings, neighbors), 3))
    assert "Exchange" not in plan[: plan.index("Generate")]


@pytest.fixture
def assert_same_in_blocks(monkeypatch):
    """Assert that the block strategy matches the stripes strategy, including for skewed rows."""

    def check(compute):
        expected = compute().toArrow()
        calls = []
        reduce_blocks = products.reduce_blocks

        def spy_reduce_blocks(*args):
            calls.append(args)
            return reduce_blocks(*args)

        monkeypatch.setattr(products, "reduce_blocks", spy_reduce_blocks)
        monkeypatch.setattr(products, "MIN_TERMS_FOR_BLOCKS", 0)
        monkeypatch.setattr(products, "MIN_TERMS_TO_ROUTE", 0)
        monkeypatch.setattr(products, "HEAVY_ROW_SIZE", 30)
        assert_same_table(compute().toArrow(), expected)
        assert expected.num_rows > 0 and calls

    return check


def test_blocks_support_slicing_with_similarity_sum(
    ratings, neighbors, monkeypatch, assert_same_in_blocks
):
    monkeypatch.setattr(products, "TERMS_PER_SLICE", 1000)
    monkeypatch.setattr(products, "_BLOCK_SAVING", 1)
    assert_same_in_blocks(
        lambda: recommend(ratings, neighbors, 3, score=similarity_sum)
    )


def test_blocks_apply_rules_with_string_ids_nulls_and_nans(
    ratings, neighbors, assert_same_in_blocks
):
    history = ratings.selectExpr(
        "string(nullif(user_id, 7)) AS user_id",
        "string(item_id) AS item_id",
        "CASE item_id WHEN 3 THEN NULL WHEN 4 THEN double('NaN') ELSE rating END AS rating",
    )
    model = neighbors.selectExpr(
        "string(item_id) AS item_id",
        "string(neighbor_id) AS neighbor_id",
        "(rank - 3) / 4 AS similarity",
    )
    pairs = (
        history.select("user_id")
        .distinct()
        .crossJoin(history.select("item_id").distinct())
    )
    allowed = materialize(pairs.where("hash(user_id, item_id) % 4 != 0"))
    rules = Rules(
        allowed=allowed, denied=allowed.where("hash(item_id, user_id) % 5 = 0")
    )
    assert_same_in_blocks(
        lambda: recommend(history, model, 3, score=signed_weighted_mean, rules=rules)
    )


def test_blocks_support_top_users_per_item(ratings, neighbors, assert_same_in_blocks):
    assert_same_in_blocks(
        lambda: top_users_per_item(ratings, neighbors, ratings, 3, weighted_mean)
    )


def test_blocks_handle_each_measure_and_min_support(ratings, assert_same_in_blocks):
    variants = [
        (formula, min_support) for formula in ARRAY_FORMULAS for min_support in (1, 3)
    ]
    assert_same_in_blocks(lambda: neighbor_variants(ratings, variants, 5))


def test_lookup_join_does_not_shuffle_extra_columns(ratings, neighbors, configured):
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            lookup_join(ratings, neighbors.where("rank = 1"), "item_id")
        )
    assert len(re.findall(r"Exchange hashpartitioning\(\w+#\d+L, hash\(", plan)) == 2


def test_materialize_does_not_rewrite_materialized_parts(spark):
    materialized = materialize_parts(spark, lambda: [spark.range(2), spark.range(2, 5)])
    assert materialized.count() == 5
    assert sorted(materialize(materialized).inputFiles()) == sorted(
        materialized.inputFiles()
    )
