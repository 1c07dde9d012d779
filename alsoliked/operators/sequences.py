"""Sequential item-to-item transitions derived from the order of each user's ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.operators.groups import (
    group_sizes,
    lookup_join,
    running_totals,
    top_per_group,
)
from alsoliked.sources.scratch import materialize


def next_items(ratings: DataFrame, n: int) -> DataFrame:
    """Return each item's ``n`` most frequent next items by ``rated_at``, breaking ties by lower id.

    ``n_users`` counts the users who made the transition, and ``share`` is their fraction of all
    transitions from the item. Uses a self-join on position so no task holds a full user history.
    """
    numbered = running_totals(
        ratings, ["rated_at", "item_id"], "user_id", position=F.lit(1)
    )
    earlier = materialize(numbered.select("user_id", "position", "item_id"))
    later = earlier.selectExpr(
        "user_id", "position - 1 AS position", "item_id AS next_item_id"
    )
    transitions = earlier.join(later, ["user_id", "position"])
    transition_counts = group_sizes(transitions, ["item_id", "next_item_id"], "n_users")
    item_totals = transition_counts.groupBy("item_id").agg(
        F.sum("n_users").alias("n_departures")
    )
    top_n = top_per_group(
        transition_counts, "item_id", [F.desc("n_users"), "next_item_id"], n
    )
    return lookup_join(top_n, item_totals, "item_id").selectExpr(
        "item_id", "next_item_id", "rank", "n_users", "n_users / n_departures AS share"
    )
