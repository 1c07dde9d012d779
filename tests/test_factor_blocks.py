"""Tests that blocked factorization limits shuffling and is independent of the block count."""

import numpy as np
import pyarrow as pa
import pytest

from alsoliked.learning import factors, retrieval
from alsoliked.learning.factor_blocks import (
    ON_BOTH_SIDES,
    NormalEquations,
    RatingBlock,
    pack_block,
)
from alsoliked.learning.factors import FactorSettings, fit_factors
from tests.support import make_df, collect_sorted


def make_five_user_message(max_vectors):
    """Build the block message from five users with rank-3 factors to four items they all rated."""
    base_row = {"block": 0, "other_block": 0, "rating": 2.0, "kind": ON_BOTH_SIDES}
    rows = [
        base_row | {"id": user, "other_id": item}
        for user in range(5)
        for item in range(4)
    ]
    equations = NormalEquations(3, 0.1, None, max_vectors)
    block = RatingBlock(pack_block(pa.Table.from_pylist(rows)), equations)
    return block.parcels(np.arange(15.0).reshape(5, 3), 1).to_pylist()[0]


def test_sends_each_vector_once_per_block():
    message = make_five_user_message(max_vectors=5)
    assert np.frombuffer(message["vectors"]).tolist() == list(range(15))
    assert message["systems"] == b""


def test_factors_are_independent_of_block_count(skewed, monkeypatch):
    ratings = skewed.selectExpr(
        "string(user_id) AS user_id", "item_id", "rating - 2 AS rating"
    )

    def fit_factor_matrix(n_blocks, part_size):
        monkeypatch.setattr(factors, "_block_count", lambda *_: n_blocks)
        monkeypatch.setattr(factors, "PART_SIZE", part_size)
        model = fit_factors(ratings, FactorSettings(3, 2, 0.1, 2.0))
        return np.array(
            [
                row[1]
                for side in (model.users, model.items)
                for row in collect_sorted(side)
            ]
        )

    assert fit_factor_matrix(7, part_size=14) == pytest.approx(
        fit_factor_matrix(1, part_size=1000), abs=1e-9
    )


def test_initial_factors_are_not_shuffled(skewed, capsys):
    settings = FactorSettings(3, 1, 0.1)
    users = factors._BlockedRatings(
        factors._flag_skewed_keys(skewed), "user_id", "item_id", 3, settings
    )
    users.start(settings).explain()
    users.blocks.unpersist()
    plan = capsys.readouterr().out
    lines_above_generate = plan[: plan.index("Generate ")].splitlines()[-4:]
    assert not any("Exchange" in line for line in lines_above_generate)


def test_popular_item_receives_lower_triangle_of_normal_equations():
    message = make_five_user_message(max_vectors=4)
    vectors = np.arange(15.0).reshape(5, 3)
    lower_triangle = (vectors.T @ vectors + 0.5 * np.eye(3))[np.tril_indices(3)]
    assert np.frombuffer(message["systems"]) == pytest.approx(
        [*lower_triangle, *2 * vectors.sum(axis=0)] * 4
    )
    assert message["vectors"] == b""


def test_later_bucket_prunes_items_that_cannot_enter_top_k(spark):
    probes = make_df(
        spark,
        [(1, [1.0], 2.0, 1, 0), (2, [1.0], None, 1, 0)],
        "user_id bigint, factors array<double>, to_beat double, shelf bigint, party bigint",
    )
    item_rows = [(item, [float(item)], 1) for item in (1, 2, 3)]
    items = make_df(
        spark, item_rows, "item_id bigint, factors array<double>, shelf bigint"
    )
    seen = make_df(
        spark, [(2, 1, [3])], "user_id bigint, shelf bigint, seen array<bigint>"
    )
    actual = collect_sorted(
        retrieval._search_buckets(probes, items, seen, 3), "user_id", "item_id"
    )
    assert actual == [(1, 2), (1, 3), (2, 1), (2, 2)]
