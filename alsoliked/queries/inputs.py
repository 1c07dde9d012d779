"""Shared helpers for loading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.operators.prepare import binarize, clean_ratings, ratings_from_orders
from alsoliked.plans.neighbor_model import NeighborModel
from alsoliked.plans.options import Options
from alsoliked.sources.lines import write_lines
from alsoliked.sources.replay import split_into_batches
from alsoliked.sources.scratch import materialize, scratch_path
from alsoliked.sources.sinks import write_id_list
from alsoliked.sources.store import TableStore
from alsoliked.sources.tables import read_table

N_FEED_BATCHES = 3

# Tanimoto similarity over full user histories, used by most recommendation queries.
OVERLAP_MODEL = Options(
    "tanimoto", boolean=True, sample_size=None, max_preferences=None
)


def ratings(spark: SparkSession, data_dir: str, table: str = "ratings") -> DataFrame:
    """Load the highest finite rating per user and item, materialized for reuse."""
    return materialize(clean_ratings(read_table(spark, data_dir, table)))


def load_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the holdout ratings with the same preprocessing as ``ratings``."""
    return ratings(spark, data_dir, "holdout_ratings")


def load_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct user-item pairs from the rating log, materialized for reuse."""
    return materialize(binarize(read_table(spark, data_dir, "ratings")))


def load_order_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive customer-part ratings from order quantities and materialize them for reuse."""
    line_items = read_table(spark, data_dir, "lineitem").toDF(
        "order_id", "item_id", "quantity"
    )
    orders = read_table(spark, data_dir, "orders").toDF("order_id", "user_id")
    return materialize(ratings_from_orders(line_items, orders))


def model(
    spark: SparkSession, data_dir: str, options: Options = OVERLAP_MODEL
) -> NeighborModel:
    """Train a neighbor model on the rating log, save it and return the reloaded model."""
    rating_log = read_table(spark, data_dir, "ratings")
    return NeighborModel.train(rating_log, options, create_temp_store(spark, "model"))


def export_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table of archived lines as text files and return the output directory."""
    path = scratch_path(spark, table)
    write_lines(read_table(spark, data_dir, table), path)
    return path


def export_rule_list(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a rule table as CSV files, including invalid rows, and return the output directory."""
    path = scratch_path(spark, table)
    write_id_list(read_table(spark, data_dir, table), path)
    return path


def load_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the full rating feed and split it into consecutive batches by ``received_at``."""
    feed = read_table(spark, data_dir, "rating_feed")
    return split_into_batches(feed, F.unix_micros("received_at"), N_FEED_BATCHES)


def create_temp_store(spark: SparkSession, name: str) -> TableStore:
    """Create an empty table store in the scratch directory."""
    return TableStore(spark, scratch_path(spark, name))
