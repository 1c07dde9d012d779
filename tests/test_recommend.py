"""Tests for recommendation scoring, filter rules and predictions."""

import pytest

from alsoliked.functions.scores import similarity_sum
from alsoliked.operators.prediction import predict_ratings
from alsoliked.operators.recommend import recommend
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.queries.inputs import load_order_ratings
from alsoliked.rules import Rules
from alsoliked.sources.scratch import materialize
from tests.samples import WORKED_EXAMPLE
from tests.support import make_df, collect_as_dict, members, collect_sorted

PAIR_SCHEMA = "user_id bigint, item_id bigint"


@pytest.fixture(scope="module")
def neighbors(example):
    return materialize(nearest_neighbors(example, "cosine_corated", 10))


def collect_scores(recommendations):
    return collect_as_dict(recommendations, "user_id", "item_id", "score")


def test_scores_unseen_items_by_weighted_mean(example, neighbors):
    expected = {
        (1, 30): 4.042039,
        (1, 50): 4.011885,
        (2, 40): 2.836636,
        (4, 10): 3.726383,
    }
    expected |= {(3, 50): 2.734487, (3, 20): 2.609049} | {
        (5, item): 4 for item in (10, 20, 40, 50)
    }
    assert collect_scores(recommend(example, neighbors)) == pytest.approx(
        expected, abs=1e-6
    )


def test_boolean_scores_with_string_ids(spark):
    rows = [(f"u{user}", f"i{item}", 1.0) for user, item, _ in WORKED_EXAMPLE]
    history = make_df(spark, rows, "user_id string, item_id string, rating double")
    model = materialize(nearest_neighbors(history, "cooccurrence", 10))
    assert collect_scores(recommend(history, model, 1, score=similarity_sum)) == {
        ("u1", "i30"): 6,
        ("u2", "i40"): 7,
        ("u3", "i20"): 6,
        ("u4", "i10"): 7,
        ("u5", "i10"): 2,
    }


def test_rules_apply_before_top_k_selection(spark, example, neighbors):
    rules = Rules(
        users=make_df(spark, [(1,), (1,), (5,), (None,)], "user_id bigint"),
        items=make_df(spark, [(30,), (40,), (50,)], "item_id bigint"),
        denied=make_df(spark, [(1, 30), (1, 30), (None, 50)], PAIR_SCHEMA),
    )
    actual = collect_scores(recommend(example, neighbors, 1, rules=rules))
    assert actual == pytest.approx({(1, 50): 4.011885, (5, 40): 4}, abs=1e-6)


def test_allowed_pairs_must_be_candidates_and_not_denied(spark, example, neighbors):
    allowed = make_df(spark, [(1, 10), (1, 50), (1, 60), (3, 20), (3, 50)], PAIR_SCHEMA)
    rules = Rules(allowed=allowed, denied=make_df(spark, [(3, 50)], PAIR_SCHEMA))
    assert set(collect_scores(recommend(example, neighbors, rules=rules))) == {
        (1, 50),
        (3, 20),
    }
    with pytest.raises(ValueError, match="allow list"):
        Rules(allowed=allowed, items=allowed)


def test_max_preferences_uses_top_ratings_but_excludes_all_seen_items(
    example, neighbors
):
    actual = recommend(example, neighbors, max_preferences=1).where("user_id = 1")
    assert collect_scores(actual) == pytest.approx({(1, 30): 5, (1, 50): 5})


def test_min_evidence_excludes_candidates_supported_by_one_item(example, neighbors):
    assert set(
        members(collect_sorted(recommend(example, neighbors, min_evidence=2)))
    ) == {1, 2, 3, 4}
