"""Neighbor model queries for recommendations, predictions, explanations and audience targeting."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.functions.scores import similarity_sum
from alsoliked.operators import prediction, serving
from alsoliked.operators.changes import additions
from alsoliked.operators.prepare import binarize, first_ratings
from alsoliked.operators.recommend import top_users_per_item, recommend
from alsoliked.operators.sequences import next_items
from alsoliked.operators.similarity import EDGE, nearest_neighbors
from alsoliked.queries import inputs
from alsoliked.rules import Rules
from alsoliked.sources.scratch import materialize
from alsoliked.sources.tables import read_table


def recommend_one_user_unseen(
    spark: SparkSession, data_dir: str, user_id: int = 1
) -> DataFrame:
    """Recommend ten unseen items for one user on demand, without a saved model."""
    return serving.recommend_for_user(
        inputs.ratings(spark, data_dir), user_id, min_support=3
    )


def predict_holdout_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings as cosine-weighted means of each user's ratings."""
    ratings = inputs.ratings(spark, data_dir)
    neighbors = materialize(nearest_neighbors(ratings, "cosine", 50))
    return prediction.predict_ratings(
        inputs.load_holdout(spark, data_dir), ratings, neighbors
    )


def predict_mean_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings from ratings mean-centered by item."""
    holdout_pairs = inputs.load_holdout(spark, data_dir).drop("rating")
    return prediction.predict_mean_centered(
        holdout_pairs, inputs.ratings(spark, data_dir)
    )


def predict_slope_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings with Slope One, using mean rating differences between items."""
    holdout_pairs = inputs.load_holdout(spark, data_dir).drop("rating")
    return prediction.predict_slope_one(holdout_pairs, inputs.ratings(spark, data_dir))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three rated items contributing to each recommendation for a target user."""
    model = inputs.model(spark, data_dir)
    recommendations = model.recommend(
        rules=Rules(users=read_table(spark, data_dir, "target_users"))
    )
    return serving.strongest_reasons(
        materialize(recommendations), model.ratings, model.neighbors
    )


def recommend_with_popular_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per target user, padding short lists with popular items."""
    users, denied_pairs = (
        read_table(spark, data_dir, name) for name in ("target_users", "deny_pairs")
    )
    model = inputs.model(spark, data_dir)
    recommendations = materialize(
        model.recommend(rules=Rules(users=users, denied=denied_pairs))
    )
    return serving.fill_with_popular(
        recommendations, users, model.ratings, 10, denied_pairs
    )


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring users for each eligible item."""
    model = inputs.model(spark, data_dir)
    items = read_table(spark, data_dir, "eligible_items")
    return top_users_per_item(model.ratings, model.neighbors, items, 10, similarity_sum)


def score_new_users_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a saved model to recommend items to users who first appear in the rating feed."""
    history = binarize(additions(read_table(spark, data_dir, "rating_feed")))
    return inputs.model(spark, data_dir).recommend_to_newcomers(history)


def recommend_parts_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten parts per customer, using ratings derived from order quantities."""
    ratings = inputs.load_order_ratings(spark, data_dir)
    neighbors = nearest_neighbors(ratings, "cosine_corated", 50, min_support=3)
    return recommend(ratings, materialize(neighbors))


def parts_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each part, return the ten parts most frequently bought in the same order."""
    line_items = read_table(spark, data_dir, "lineitem")
    baskets = materialize(binarize(line_items.toDF("user_id", "item_id", "quantity")))
    neighbors = nearest_neighbors(baskets, "confidence", 10)
    co_purchases = neighbors.select(*EDGE, "rank", "support", "similarity")
    return co_purchases.toDF(
        "part_id", "other_part_id", "rank", "n_orders", "confidence"
    )


def items_rated_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the ten items most often rated next (e.g. sequels), ignoring re-ratings."""
    return next_items(first_ratings(read_table(spark, data_dir, "ratings")), 10)
