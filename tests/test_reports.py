"""Tests for experiments and reports on a rating matrix small enough to verify by hand.

Items 10 and 20 share two users, and each shares one with item 30. With co-occurrence similarity,
the predicted rating is (4 + 2) / 2 = 3 for user 1 and item 30 (error +1), and 2 for user 3 and
item 20 (error -3). User 9 is not in the training set.
"""

import hashlib
from datetime import UTC, datetime
from math import log2, sqrt

import pytest
from alsoliked.operators.profile import rule_list_report
from alsoliked.operators.search import find_account_rings
from alsoliked.operators.sequences import next_items
from tests.support import RATING_SCHEMA, make_df, members, collect_sorted

TRAIN = [
    (1, 10, 4.0),
    (1, 20, 2.0),
    (2, 10, 5.0),
    (2, 20, 3.0),
    (2, 30, 1.0),
    (3, 10, 2.0),
]
TEST = [(1, 30, 2.0), (3, 20, 5.0), (9, 10, 3.0)]
RECOMMENDATIONS = [(1, 30, 1), (3, 20, 1), (3, 30, 2)]

PAIR_SCHEMA = "user_id bigint, item_id bigint"
RECOMMENDATION_SCHEMA = f"{PAIR_SCHEMA}, rank bigint"
TIMED_SCHEMA = f"{RATING_SCHEMA}, rated_at timestamp"


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_rule_list_report_counts_data_quality_issues(spark):
    rule_lists = {
        "allow": make_df(spark, [(1, 30), (3, 20)], PAIR_SCHEMA),
        "deny": make_df(
            spark, [(1, 30), (1, 30), (1, 99), (None, 10), (2, None)], PAIR_SCHEMA
        ),
        "users": make_df(spark, [(1,), (7,), (None,)], "user_id bigint"),
    }
    assert collect_sorted(
        rule_list_report(rule_lists, make_df(spark, TRAIN), ("allow", "deny"))
    ) == [
        ("allow", 2, 0, 2, 0, 1),
        ("deny", 5, 2, 2, 1, 1),
        ("users", 3, 1, 2, 1, 0),
    ]


def test_account_rings_include_transitively_linked_users(spark):
    # User 6 shares four of five items with user 5, and five of six with user 7.
    sizes = {5: 4, 6: 5, 7: 6, 8: 9, 9: 2, 10: 2}
    ratings = make_df(
        spark, [(user, item, 3.0) for user in sizes for item in range(sizes[user])]
    )
    assert collect_sorted(find_account_rings(ratings, 0.8, min_items=3)) == [
        (5, 5, 3),
        (6, 5, 3),
        (7, 5, 3),
    ]


def test_next_items_follows_rating_timestamp_order(spark):
    sequences = {1: [30, 10, 20], 2: [10, 20], 3: [10, 30], 4: [10]}
    rows = [
        (user, item, 3.0, datetime(2022, 1, day, tzinfo=UTC))
        for user, sequence in sequences.items()
        for day, item in enumerate(sequence, 1)
    ]
    assert collect_sorted(
        next_items(make_df(spark, rows, TIMED_SCHEMA), 2)
    ) == approx_rows((10, 20, 1, 2, 2 / 3), (10, 30, 2, 1, 1 / 3), (30, 10, 1, 1, 1))
