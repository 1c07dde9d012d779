"""Tests that operators minimize storage and shuffle volume without changing results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from alsoliked.operators import blocks, prediction, products, sampling
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.sources.scratch import materialize
from tests.support import assert_same_table, executed_plan, make_df


@pytest.fixture(scope="module")
def ratings(skewed):
    return materialize(skewed)


def test_detects_large_groups_without_shuffling_join_inputs(
    ratings, monkeypatch, configured
):
    monkeypatch.setattr(products, "TILE_SIZE", 4)
    left, right = (products.add_side_suffix(ratings, "item_id", side) for side in "ab")
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stripes = products.build_stripes(
            left, right, "item_id", "user_id_a", "user_id_b"
        )
        assert "SortMergeJoin" not in "".join(
            line
            for line in executed_plan(stripes.rows).splitlines()
            if "LeftOuter" in line
        )


def test_downsampling_ranks_only_groups_above_limit(spark, monkeypatch):
    rows = [(1, item, 1.0) for item in range(5)] + [
        (user, 9, 1.0) for user in range(2, 6)
    ]
    ranked_counts = []
    original_lowest_draws = sampling._lowest_draws

    def spy_lowest_draws(df, *args):
        ranked_counts.append(df.count())
        return original_lowest_draws(df, *args)

    monkeypatch.setattr(sampling, "_lowest_draws", spy_lowest_draws)
    assert (
        sampling.downsample_matrix(make_df(spark, [*rows, (7, 7, 1.0)]), 3).count()
        == 3 + 3 + 1
    )
    assert ranked_counts == [5, 4]


def test_unmatched_histories_are_not_shuffled(ratings, monkeypatch):
    query_pairs = ratings.where("user_id = 3").selectExpr(
        "user_id", "item_id AS neighbor_id"
    )
    monkeypatch.setattr(products, "_packed_join", lambda left, *_: left)
    shuffled = products.build_stripes(
        ratings, query_pairs, "user_id", "item_id", "neighbor_id"
    )
    assert shuffled.count() == query_pairs.count() > 0


def test_serialized_history_uses_less_than_two_bytes_per_id():
    ids = [
        2**63 - 1,
        -(2**63),
        *np.random.default_rng(1).choice(2**20, 4000, False).tolist(),
    ]
    tile = pa.table({"row": [[1]], "_block": [[0]], "id": [ids]})
    payloads = pa.Table.from_batches(blocks._parcels(tile, ["row"], ["id"], 1, []))["b"]
    distinct_ids, indices, *_ = blocks._deserialize_side(payloads, "id", [])
    assert sorted(distinct_ids.take(indices).to_pylist()) == sorted(ids)
    assert payloads.nbytes < 2 * len(ids)


def test_counts_overlaps_in_blocks_despite_extreme_ratings(ratings, monkeypatch):
    expected = nearest_neighbors(ratings, "tanimoto", 5).toArrow()
    calls, reduce_blocks = [], products.reduce_blocks
    monkeypatch.setattr(products, "MIN_TERMS_FOR_BLOCKS", 0)
    monkeypatch.setattr(
        products,
        "reduce_blocks",
        lambda *args: calls.append(args) or reduce_blocks(*args),
    )
    extreme_ratings = ratings.selectExpr(
        "user_id", "item_id", "rating * 1e200 AS rating"
    )
    assert_same_table(
        nearest_neighbors(extreme_ratings, "tanimoto", 5).toArrow(), expected
    )
    assert calls
