"""Rating predictions for given user-item pairs.

Each predictor takes distinct ``pairs`` and adds ``prediction`` and ``evidence``, preserving all
input rows and columns.
"""

from collections.abc import Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.measures import ARRAY_FORMULAS, cosine
from alsoliked.functions.scores import weighted_mean
from alsoliked.operators.groups import group_sizes, lookup_join, union_all
from alsoliked.operators.pairs import CoRatings
from alsoliked.operators.prepare import PAIR, center_ratings, mean_ratings
from alsoliked.operators.products import tiled_join
from alsoliked.operators.similarity import EDGE, item_similarities, similarity_edges
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

# Up to this many pairs per user, crossing them with the history is cheap enough to skip
# estimating the cost of the alternative.
SMALL_PAIR_COUNT = 200

# Correlations below this magnitude do not count as evidence.
_MIN_CORRELATION = 1e-6


def neighbor_terms(
    pairs: DataFrame, history: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Return one row per pair and rated item (``via_item_id``) that has the target as a neighbor.

    Rows include the user's ``rating`` of that item and the other columns of ``neighbors``. For each
    user, the join strategy with fewer terms is used: crossing the requested pairs with the rated
    items, or expanding the rated items into their neighbor lists.
    """
    queries = pairs.select("user_id", F.col("item_id").alias("neighbor_id"))
    history = history.select(*PAIR, "rating")
    expansion_users = _select_users_for_history_expansion(queries, history, neighbors)
    direct_queries = (
        queries
        if expansion_users is None
        else lookup_join(queries, expansion_users, "user_id", "left_anti")
    )
    candidates = tiled_join(history, direct_queries, "user_id", *EDGE)
    terms = lookup_join(candidates, neighbors, EDGE)
    if expansion_users is not None:
        history_to_expand = lookup_join(
            history, expansion_users, "user_id", "left_semi"
        )
        expanded = tiled_join(
            neighbors, history_to_expand, "item_id", "neighbor_id", "user_id"
        )
        terms = terms.unionByName(
            expanded.join(queries, ["user_id", "neighbor_id"], "left_semi")
        )
    return terms.withColumnsRenamed(
        {"item_id": "via_item_id", "neighbor_id": "item_id"}
    )


def neighbor_predictions(
    pairs: DataFrame,
    history: DataFrame,
    neighbors: DataFrame,
    model_keys: Sequence[str] = (),
    neighbor_counts: Sequence[int] = (),
) -> DataFrame:
    """Return weighted means for pairs with evidence, per model if ``model_keys`` is given.

    With ``neighbor_counts``, each value defines a model that uses only the top ``n_neighbors`` of
    each list. These models share their edges until the terms have been computed.
    """
    terms = neighbor_terms(pairs, history, neighbors)
    if neighbor_counts:
        n_neighbors = F.explode(F.lit(list(neighbor_counts)).cast("array<bigint>"))
        terms = terms.repartition(*PAIR).withColumn("n_neighbors", n_neighbors)
        terms = terms.where("rank <= n_neighbors")
    return _aggregate_predictions(terms, weighted_mean(), model_keys)


def predict_ratings(
    pairs: DataFrame, history: DataFrame, neighbors: DataFrame
) -> DataFrame:
    """Predict the similarity-weighted mean of the user's ratings, or null without evidence."""
    return _join_predictions(pairs, neighbor_predictions(pairs, history, neighbors))


def predict_mean_centered(
    pairs: DataFrame, ratings: DataFrame, min_support: int = 3
) -> DataFrame:
    """Predict the item's mean plus the user's weighted mean deviation on correlated items.

    Negative correlations count too. Without evidence the prediction falls back to the item's mean,
    which is null for an unrated item.
    """
    require_positive(min_support=min_support)
    deviations = materialize(center_ratings(ratings, "item_id"))
    co_ratings = CoRatings(deviations, ["squares"])

    def compute_vote(
        pair: SimpleNamespace, deviation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        similarity = ARRAY_FORMULAS[cosine](pair)
        is_valid = (pair.support >= min_support) & (abs(similarity) >= _MIN_CORRELATION)
        return similarity * deviation, abs(similarity) * is_valid

    if co_ratings.suits_arrays:
        statistics = ["support", "sum_xy", "squares_a", "squares_b"]
        offsets = _average_votes(
            pairs, co_ratings.votes(pairs, statistics, compute_vote)
        )
    else:
        correlations = item_similarities(deviations, "cosine", min_support=min_support)
        valid_correlations = materialize(
            correlations.where(F.abs("similarity") >= _MIN_CORRELATION)
        )
        offsets = predict_ratings(
            pairs, deviations, similarity_edges(valid_correlations)
        )
    with_means = lookup_join(
        offsets, mean_ratings(ratings, "item_id", "_mean"), "item_id", "left"
    )
    prediction = F.col("_mean") + F.coalesce("prediction", F.lit(0.0))
    return with_means.withColumn("prediction", prediction).select(*offsets.columns)


def predict_slope_one(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predict ratings with Weighted Slope One (Lemire and Maclachlan 2005).

    Each of the user's ratings is offset by the mean difference between the two items and weighted
    by their number of common users. Without evidence the prediction is null.
    """
    co_ratings = CoRatings(ratings, totals=())
    queries = pairs.select(*PAIR)
    predictions = []
    if co_ratings.suits_arrays:
        votes = co_ratings.votes(
            queries, ["support", "sum_x", "sum_y"], _slope_one_vote
        )
        return _average_votes(pairs, votes)
    if co_ratings.dominant_user is not None:
        is_dominant = F.col("user_id") == co_ratings.dominant_user
        dominant_ratings = ratings.where(is_dominant)
        other_ratings = ratings.where(~is_dominant)
        predictions.append(
            _slope_one_by_item(
                queries.where(is_dominant), dominant_ratings, other_ratings
            )
        )
        queries = queries.where(~is_dominant)

    history = ratings.selectExpr("user_id", "item_id AS via_item_id", "rating")
    item_cols = ("item_id", "via_item_id")
    candidates = tiled_join(queries, history, "user_id", *item_cols).where(
        "item_id != via_item_id"
    )
    ordered = candidates.withColumns(
        {"item_a": F.least(*item_cols), "item_b": F.greatest(*item_cols)}
    )
    diff_sum = F.expr("if(item_id = item_a, sum_x - sum_y, sum_y - sum_x)")
    prediction = F.sum(F.col("support") * F.col("rating") + diff_sum) / F.sum("support")
    predictions.append(_aggregate_predictions(co_ratings.attach(ordered), prediction))
    return _join_predictions(pairs, union_all(predictions))


def _select_users_for_history_expansion(
    queries: DataFrame, history: DataFrame, neighbors: DataFrame
) -> DataFrame | None:
    high_volume_users = group_sizes(queries, "user_id", "n_asked").where(
        F.col("n_asked") > SMALL_PAIR_COUNT
    )
    if high_volume_users.isEmpty():
        return None
    degrees = group_sizes(neighbors, "item_id", "degree")
    costs = lookup_join(
        lookup_join(history, high_volume_users, "user_id"), degrees, "item_id", "left"
    )
    saving = F.sum(F.col("n_asked") - F.zeroifnull("degree")).alias("saving")
    expansion_users = materialize(
        costs.groupBy("user_id").agg(saving).where("saving > 0").drop("saving")
    )
    return None if expansion_users.isEmpty() else expansion_users


def _slope_one_by_item(
    queries: DataFrame, history: DataFrame, other_ratings: DataFrame
) -> DataFrame:
    """Compute Slope One for the dominant user without crossing the queries with their history."""
    pair_stats = CoRatings(other_ratings, totals=()).rows(
        lambda pairs: pairs, items=queries
    )
    terms = lookup_join(
        pair_stats, history.selectExpr("item_id AS item_b", "rating"), "item_b"
    )
    other_votes = terms.groupBy(F.col("item_a").alias("item_id")).agg(
        F.expr("sum(support * rating + sum_x - sum_y) AS votes"),
        F.sum("support").alias("weight"),
        F.count("*").alias("evidence"),
    )
    # With the dominant user's own differences, every other item predicts the existing rating.
    n_other_items = F.lit(history.count() - 1)
    dominant_votes = history.select(
        "item_id", F.col("rating") * n_other_items, n_other_items, n_other_items
    )
    prediction = (F.sum("votes") / F.sum("weight")).alias("prediction")
    votes_by_item = other_votes.union(dominant_votes).groupBy("item_id")
    return queries.join(
        votes_by_item.agg(prediction, F.max("evidence").alias("evidence")), "item_id"
    )


def _slope_one_vote(
    pair: SimpleNamespace, rating: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return pair.support * rating + (pair.sum_x - pair.sum_y), pair.support


def _average_votes(pairs: DataFrame, votes: DataFrame) -> DataFrame:
    return _join_predictions(
        pairs, votes.selectExpr(*PAIR, "votes / weight AS prediction", "evidence")
    )


def _aggregate_predictions(
    terms: DataFrame, prediction: Column, model_keys: Sequence[str] = ()
) -> DataFrame:
    return terms.groupBy(*model_keys, *PAIR).agg(
        prediction.alias("prediction"), F.count("*").alias("evidence")
    )


def _join_predictions(pairs: DataFrame, predictions: DataFrame) -> DataFrame:
    return pairs.join(predictions, PAIR, "left").fillna(0, "evidence")
