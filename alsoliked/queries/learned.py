"""Queries that fit and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.learning import embeddings
from alsoliked.learning.biases import fit_biases
from alsoliked.learning.blend import add_blend_features, fit_blend
from alsoliked.learning.neighbor_weights import fit_neighbor_weights
from alsoliked.learning.rating_model import RatingModel
from alsoliked.operators.prepare import PAIR, binarize
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.plans.factor_lists import recommend_by_factors
from alsoliked.queries import inputs
from alsoliked.sources.scratch import materialize
from alsoliked.sources.tables import read_table


def fit_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline model: the global mean plus regularized user and item biases."""
    return fit_biases(inputs.ratings(spark, data_dir)).as_table()


def factor_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the holdout ratings from a saved latent factor model."""
    store = inputs.create_temp_store(spark, "model")
    RatingModel.fit(inputs.ratings(spark, data_dir)).save(store)
    return RatingModel.load(store).predict(inputs.load_holdout(spark, data_dir))


def factor_model_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user with an implicit-feedback latent factor model."""
    holdout = binarize(read_table(spark, data_dir, "holdout_ratings"))
    store = inputs.create_temp_store(spark, "model")
    return recommend_by_factors(
        inputs.load_preferences(spark, data_dir), store, holdout
    )


def item_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn 16-dimensional unit-length item embeddings from co-occurrence and save them."""
    vectors = embeddings.fit_item_embeddings(inputs.load_preferences(spark, data_dir))
    return inputs.create_temp_store(spark, "model").replace("item_embeddings", vectors)


def learned_neighbor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for each item's ten neighbors, down-weighting redundant neighbors."""
    return fit_neighbor_weights(inputs.load_preferences(spark, data_dir))


def blended_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and apply a linear blend of the neighborhood prediction, user mean and item mean."""
    ratings = inputs.ratings(spark, data_dir)
    neighbors = materialize(nearest_neighbors(ratings, "tanimoto", 50))
    examples = materialize(
        add_blend_features(inputs.load_holdout(spark, data_dir), ratings, neighbors)
    )
    blend = fit_blend(examples)
    blend.save(inputs.create_temp_store(spark, "blend"))
    return examples.select(*PAIR, "rating", blend.prediction().alias("prediction"))


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by preference, including each segment's size and ten most representative items."""
    return embeddings.segment_users(inputs.ratings(spark, data_dir))
