"""Tests that skewed keys do not change results or unbalance tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from alsoliked.operators import pairs, products
from alsoliked.operators.groups import (
    group_sizes,
    lookup_join,
    running_totals,
    top_per_group,
)
from alsoliked.operators.pairs import CoRatings, item_pairs, pair_statistics
from alsoliked.operators.recommend import recommend
from alsoliked.operators.sampling import downsample_matrix, sample_history
from alsoliked.operators.similarity import EDGE, item_similarities, nearest_neighbors
from alsoliked.operators.vectors import item_vector_blocks
from alsoliked.sources.scratch import materialize
from tests.support import executed_plan, make_df, collect_as_dict, collect_sorted

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_single_user_item_pairs_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(products, "TILE_SIZE", 50)
    monkeypatch.setattr(products, "PACKED_TERMS_PER_TASK", 125_000)
    history = make_df(spark, [(1, item, 3.0) for item in range(1000)])
    partition_sizes = collect_as_dict(
        item_pairs(history).groupBy(F.spark_partition_id()).count()
    )
    assert sum(partition_sizes.values()) == 1000 * 999 // 2
    assert max(partition_sizes.values()) < 0.25 * sum(partition_sizes.values())


def test_aqe_splits_skewed_lookup_join_between_aggregations(spark, configured):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "id"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(skew_join_settings):
        joined = lookup_join(df, group_sizes(df, "k", "size"), "k")
        assert "skew=true" in executed_plan(joined.groupBy("k").sum("id", "size"))


def test_lookup_join_matches_int_and_bigint_keys(spark):
    df = make_df(spark, [(1,), (2,)], "k int")
    lookup_df = make_df(spark, [(1, 5)], "k bigint, v int")
    assert collect_sorted(lookup_join(df, lookup_df, "k", "left")) == [
        (1, 5),
        (2, None),
    ]


@pytest.mark.parametrize("n", [3, 1200])
def test_top_per_group_applies_partial_limit_before_final_ranking(spark, n):
    df = spark.range(0, 6000, numPartitions=4).selectExpr("id % 2 AS k", "id")
    top_n_df = top_per_group(df, "k", [F.desc("id"), "id"], n)
    assert collect_as_dict(top_n_df, "k", "rank", "id") == {
        (k, rank): 6000 + k - 2 * rank for k in (0, 1) for rank in range(1, n + 1)
    }
    assert re.search(r"WindowGroupLimit.*Partial|xxhash64", executed_plan(top_n_df))


def test_running_totals_continue_across_range_partitions(spark, configured):
    df = spark.range(500).selectExpr("if(id % 5 = 0, id % 3, 1) AS k", "id")
    with configured(NO_COALESCE_SETTINGS):
        actual = collect_sorted(
            running_totals(df, ["id"], "k", run=F.col("id")), "id", "k", "run"
        )
    expected_totals = Counter()
    for value, key, running_total in actual:
        expected_totals[key] += value
        assert running_total == expected_totals[key]
    assert len(actual) == 500


def test_hot_item_vector_is_split_into_consecutive_blocks(skewed, configured):
    with configured(NO_COALESCE_SETTINGS):
        blocks = item_vector_blocks(skewed, 16).where("item_id = 0")
        rows = collect_sorted(blocks, "block_no", "n_users", "user_ids")
    assert rows == [
        (block_no, 50, list(range(50))[16 * block_no :][:16]) for block_no in range(4)
    ]


def test_samples_are_uniform_and_ignore_row_order(spark):
    rows = [(user, item, 3.0) for user in range(60) for item in range(60)]
    ratings = make_df(spark, rows)
    reordered = make_df(spark, rows[::-1]).repartition(5)
    history_sample = collect_sorted(sample_history(ratings, 30))
    assert set(Counter(user for user, _, _ in history_sample).values()) == {30}
    assert sum(item < 30 for _, item, _ in history_sample) / len(
        history_sample
    ) == pytest.approx(0.5, abs=0.05)
    assert history_sample != collect_sorted(sample_history(ratings, 30, seed=1))

    matrix_sample = collect_sorted(
        downsample_matrix(ratings, 30, independent_draws=True)
    )
    assert set(matrix_sample) < set(history_sample)
    assert max(Counter(item for _, item, _ in matrix_sample).values()) == 30
    assert matrix_sample == collect_sorted(
        downsample_matrix(reordered, 30, independent_draws=True)
    )


def test_scoring_few_users_does_not_shuffle_full_model(spark):
    model = (
        spark.range(5000).selectExpr("id div 5", "id", "1D").toDF(*EDGE, "similarity")
    )
    recommendations = recommend(make_df(spark, [(1, 7, 4.0)]), materialize(model))
    assert collect_sorted(recommendations, "item_id") == [
        (item,) for item in range(35, 40)
    ]
    assert re.search(r"BroadcastHashJoin .*LeftSemi", executed_plan(recommendations))


def test_terms_are_summed_and_ranked_without_shuffle(skewed):
    ratings = materialize(skewed)
    neighbors = nearest_neighbors(ratings, "cooccurrence", 5)
    training_plan, scoring_plan = map(
        executed_plan, (neighbors, recommend(ratings, materialize(neighbors)))
    )
    for plan in (training_plan, scoring_plan):
        assert "Exchange" not in plan[: plan.index("Generate posexplode")]
        assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert "rating#" not in training_plan and "count_a" not in training_plan


@pytest.fixture
def stored_histories(monkeypatch):
    """Capture each history DataFrame materialized for pair generation."""
    captured_dfs = []
    monkeypatch.setattr(
        products, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    return captured_dfs


@pytest.mark.parametrize(
    ("measure", "totals"),
    [("cosine_corated", []), ("tanimoto", ["count"]), ("cosine", ["squares"])],
)
def test_materializes_only_totals_required_by_measure(
    example, stored_histories, measure, totals
):
    item_similarities(example, measure)
    assert [
        name for name in pairs.TOTALS if name in stored_histories[0].columns
    ] == totals


@pytest.mark.parametrize("n_asked", [3, 10_000])
def test_unrequested_pairs_are_skipped_or_filtered_before_shuffle(
    skewed, monkeypatch, n_asked
):
    all_pair_stats = pair_statistics(skewed).select(*pairs.ITEM_PAIR, *pairs.MOMENTS)
    expected = collect_sorted(all_pair_stats)[::-2][:n_asked]
    requested_pairs = [row[:2] for row in [*expected, (998, 999)]]
    reduced_dfs = []

    def spy_reduce_rows(*args):
        reduced_dfs.append(products.reduce_rows(*args))
        return reduced_dfs[-1]

    monkeypatch.setattr(pairs, "reduce_rows", spy_reduce_rows)
    actual = CoRatings(skewed).attach(
        make_df(skewed.sparkSession, requested_pairs, "item_a long, item_b long")
    )
    assert collect_sorted(actual, *all_pair_stats.columns) == sorted(expected)
    assert [df.count() for df in reduced_dfs] == (
        [] if n_asked == 3 else [len(expected)]
    )
