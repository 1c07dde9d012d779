"""Clean and deduplicate a raw rating log into a matrix with one rating per user and item."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.numeric import is_finite
from alsoliked.operators.groups import group_sizes, lookup_join
from alsoliked.sources.ratings import IMPLICIT_RATING
from alsoliked.validation import require_choice, require_positive

PAIR = ["user_id", "item_id"]
DEDUP_POLICIES = ("max", "mean", "latest", "error")

# Relative tolerance within which a deviation is treated as rounding error in the mean.
_MEAN_PRECISION = 1e-14

_UNITS_PER_HALF_STAR = 5


def has_ids() -> Column:
    """Check that both ``user_id`` and ``item_id`` are non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def is_valid_rating() -> Column:
    """Check that a row has both ids and a finite rating."""
    return has_ids() & is_finite("rating")


def resolved_rating(dedup_policy: str) -> Column:
    """Return the aggregate expression that deduplicates the ratings of a user-item pair.

    ``latest`` orders by ``rated_at``, treating nulls as oldest and breaking ties by highest rating.
    ``error`` fails the job if the values differ.
    """
    require_choice("repeat policy", dedup_policy, DEDUP_POLICIES)
    if dedup_policy == "mean":
        return F.avg("rating")
    if dedup_policy == "latest":
        return F.max(F.struct("rated_at", "rating"))["rating"]
    if dedup_policy == "error":
        error_message = F.format_string("user %s gave item %s different ratings", *PAIR)
        all_equal = F.min("rating") == F.max("rating")
        return F.when(all_equal, F.max("rating")).otherwise(
            F.raise_error(error_message)
        )
    return F.max("rating")


def clean_ratings(raw_ratings: DataFrame, dedup_policy: str = "max") -> DataFrame:
    """Drop invalid rows and deduplicate to one finite rating per user and item."""
    return (
        raw_ratings.where(is_valid_rating())
        .groupBy(*PAIR)
        .agg(resolved_rating(dedup_policy).alias("rating"))
    )


def clean_ratings_with_counts(
    raw_ratings: DataFrame, dedup_policy: str = "max"
) -> DataFrame:
    """Deduplicate like ``clean_ratings`` and add ``n_lines``, the source row count per rating."""
    rating = resolved_rating(dedup_policy).alias("rating")
    n_lines = F.count("*").alias("n_lines")
    return raw_ratings.where(is_valid_rating()).groupBy(*PAIR).agg(rating, n_lines)


def clean_ratings_with_timestamps(raw_ratings: DataFrame) -> DataFrame:
    """Return the highest rating per user and item, with the pair's first and last timestamps."""
    return (
        raw_ratings.where(is_valid_rating())
        .groupBy(*PAIR)
        .agg(
            F.max("rating").alias("rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("rated_at"),
        )
    )


def first_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Return the earliest timestamped rating per user and item, breaking ties by highest rating."""
    earliest = F.min(
        F.struct("rated_at", (-F.col("rating")).alias("_descending"), "rating")
    )
    timestamped = raw_ratings.where(is_valid_rating() & F.col("rated_at").isNotNull())
    deduplicated = timestamped.groupBy(*PAIR).agg(earliest.alias("_first"))
    return deduplicated.select(*PAIR, "_first.rating", "_first.rated_at")


def binarize(raw_ratings: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs, each rated 1 regardless of its original value."""
    pairs = raw_ratings.where(has_ids()).select(*PAIR).distinct()
    return pairs.withColumn("rating", F.lit(IMPLICIT_RATING))


def filter_active_users(ratings: DataFrame, min_items: int) -> DataFrame:
    """Keep the ratings of users who have at least ``min_items`` items."""
    require_positive(min_items=min_items)
    if min_items == 1:
        return ratings
    active_users = group_sizes(ratings, "user_id", "_size").where(
        F.col("_size") >= min_items
    )
    return lookup_join(ratings, active_users, "user_id", "left_semi")


def user_history(ratings: DataFrame, user_id: int | str) -> DataFrame:
    """Return all ratings by the given user."""
    return ratings.where(F.col("user_id") == user_id)


def mean_ratings(ratings: DataFrame, key: str, mean_col: str) -> DataFrame:
    """Return the mean rating per user or item, clamped to be exact if its ratings are all equal."""
    mean = F.least(F.greatest(F.avg("rating"), F.min("rating")), F.max("rating"))
    return ratings.groupBy(key).agg(mean.alias(mean_col))


def center_ratings(ratings: DataFrame, key: str) -> DataFrame:
    """Replace each rating with its deviation from the user or item mean."""
    deviation = F.col("rating") - F.col("_mean")
    centered = F.when(
        F.abs(deviation) > _MEAN_PRECISION * F.abs("_mean"), deviation
    ).otherwise(0.0)
    with_means = lookup_join(ratings, mean_ratings(ratings, key, "_mean"), key, "left")
    return with_means.select(*PAIR, centered.alias("rating"))


def ratings_from_orders(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive ratings from orders: half a star per five units of the largest purchase, rounded up.

    ``order_lines`` has ``order_id, item_id, quantity``; ``orders`` has ``order_id, user_id``.
    """
    purchases = lookup_join(
        order_lines.where(is_finite("quantity")), orders, "order_id"
    )
    stars = F.ceil(F.col("quantity") / _UNITS_PER_HALF_STAR) / 2
    return clean_ratings(purchases.withColumn("rating", stars))
