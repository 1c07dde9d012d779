"""Queries for loading, capping, sampling, vectorizing and splitting ratings."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.operators import sampling, splits, vectors
from alsoliked.operators.prepare import (
    clean_ratings,
    filter_active_users,
    clean_ratings_with_timestamps,
)
from alsoliked.plans import loading
from alsoliked.queries import inputs
from alsoliked.sources.scratch import materialize, scratch_path
from alsoliked.sources.tables import read_table


def load_csv_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into a validated table with one rating per user and item."""
    source = inputs.export_text_files(spark, data_dir, "csv_lines")
    return loading.load_ratings(source, inputs.create_temp_store(spark, "ratings"))


def index_pipe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pipe-separated files and map their string IDs to contiguous integer indices."""
    source = inputs.export_text_files(spark, data_dir, "pipe_train_lines")
    return loading.index_ratings(
        source, inputs.create_temp_store(spark, "indexed"), separator="|"
    )


def prepare_preference_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the preference matrix for users with at least two items, and read it back."""
    source = inputs.export_text_files(spark, data_dir, "preference_lines")
    return loading.prepare_matrix(
        source, inputs.create_temp_store(spark, "matrix"), min_preferences=2
    )


def cap_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the 500 most recent ratings for each user with at least two ratings."""
    ratings = clean_ratings_with_timestamps(
        read_table(spark, data_dir, "ratings")
    ).drop("first_rated_at")
    return sampling.recent_history(filter_active_users(materialize(ratings), 2))


def sample_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly downsample each user's history to at most 500 ratings."""
    return sampling.sample_history(_load_clean_ratings(spark, data_dir))


def downsample_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly downsample to at most 500 ratings per user, then per item."""
    return sampling.downsample_matrix(
        inputs.ratings(spark, data_dir), independent_draws=True
    )


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse rating vector for each user."""
    return vectors.user_vectors(_load_clean_ratings(spark, data_dir))


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse rating vector for each item, in blocks of 1000 users."""
    return vectors.item_vector_blocks(_load_clean_ratings(spark, data_dir))


def split_ratings_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings by hash into training (about 80%) and test (about 20%) files."""
    split = splits.split_holdout(_load_clean_ratings(spark, data_dir))
    return loading.write_split_files(split, scratch_path(spark, "split"))


def split_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest item by ``first_rated_at``."""
    ratings = clean_ratings_with_timestamps(
        read_table(spark, data_dir, "ratings")
    ).drop("rated_at")
    split = splits.split_leave_last_out(materialize(ratings))
    return loading.write_split_tables(split, inputs.create_temp_store(spark, "split"))


def _load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))
