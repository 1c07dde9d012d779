"""Data quality audits and profiling reports for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.operators import profile, sketches
from alsoliked.operators.prepare import binarize, clean_ratings
from alsoliked.sources.ratings import CSV, parse_lines
from alsoliked.sources.tables import read_table

RULE_TABLES = ("target_users", "eligible_items", "deny_pairs", "allow_pairs")
HISTORY_LIMITS = (20, 50, 100, 200, 500, 1000)
PERMILLES = (500, 900, 990, 999)


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each CSV file by validation status."""
    return profile.line_status_counts(
        parse_lines(read_table(spark, data_dir, "csv_lines"), CSV)
    )


def audit_rule_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule list's incomplete, duplicate, unknown and conflicting entries."""
    rule_lists = {name: read_table(spark, data_dir, name) for name in RULE_TABLES}
    ratings = read_table(spark, data_dir, "ratings")
    return profile.rule_list_report(
        rule_lists, ratings, opposed=("deny_pairs", "allow_pairs")
    )


def resolve_repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the max, mean and latest deduplication policies on duplicate user-item pairs."""
    return profile.find_duplicate_ratings(read_table(spark, data_dir, "ratings"))


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact size, density and co-rating count of the rating matrix."""
    return profile.matrix_summary(read_table(spark, data_dir, "ratings"))


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating aggregates, popularity rank and cumulative share of ratings."""
    return profile.popularity_curve(
        clean_ratings(read_table(spark, data_dir, "ratings"))
    )


def history_cap_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and co-ratings retained under each candidate history length limit."""
    return profile.history_limit_costs(
        _load_distinct_pairs(spark, data_dir), HISTORY_LIMITS
    )


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's distinct users per year and overall from the raw ratings."""
    return sketches.estimate_item_reach(read_table(spark, data_dir, "ratings"))


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of items per user and users per item, to choose sampling limits."""
    return sketches.estimate_size_quantiles(
        _load_distinct_pairs(spark, data_dir), PERMILLES
    )


def approx_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the row count of the unpruned similarity matrix before building it."""
    return sketches.estimate_model_size(_load_distinct_pairs(spark, data_dir))


def _load_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return binarize(read_table(spark, data_dir, "ratings"))
