"""Unit-length item and user embeddings, and user segmentation based on them."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.numeric import ZERO_TOLERANCE
from alsoliked.functions.vectors import aggregate_elementwise, length
from alsoliked.learning.factors import FactorSettings, fit_factors
from alsoliked.operators.groups import group_sizes, lookup_join, top_per_group
from alsoliked.sources.scratch import materialize

EMBEDDING_FACTOR_SETTINGS = FactorSettings(
    rank=16, iterations=5, regularization=0.1, confidence=3.0
)

_MIN_PARTITIONS = 8
_USERS_PER_PARTITION = 500_000


def fit_item_embeddings(
    preferences: DataFrame, settings: FactorSettings = EMBEDDING_FACTOR_SETTINGS
) -> DataFrame:
    """Return each item's ``n_users`` and ``embedding``. Items with similar audiences are close."""
    embeddings = _directions(
        fit_factors(preferences, settings).items, "item_id", settings.rank
    )
    return group_sizes(preferences, "item_id", "n_users").join(embeddings, "item_id")


def segment_users(
    ratings: DataFrame,
    n_segments: int = 12,
    n_typical_items: int = 10,
    settings: FactorSettings = EMBEDDING_FACTOR_SETTINGS,
) -> DataFrame:
    """Return each user's ``segment``, with its ``segment_size`` and ``typical_items``.

    Most rating vectors overlap only on popular items, so they are first reduced to latent factors,
    with more weight on higher ratings. K-means then clusters the normalized factors. Typical items
    are those whose share of users within the segment most exceeds their share of all users.
    """
    embeddings = _directions(
        fit_factors(ratings, settings).users, "user_id", settings.rank
    )
    members = materialize(
        _cluster_users(materialize(embeddings), n_segments, settings.seed)
    )
    segment_sizes = group_sizes(members, "segment", "segment_size")

    counts = group_sizes(
        lookup_join(ratings, members, "user_id"), ["segment", "item_id"], "inside"
    )
    counts = lookup_join(counts, group_sizes(ratings, "item_id", "overall"), "item_id")
    n_users = members.agg(F.count("*")).scalar()
    excess_share = F.col("inside") / F.col("segment_size") - F.col("overall") / n_users
    scored = lookup_join(counts, segment_sizes, "segment").withColumn(
        "excess", excess_share
    )
    typical_items = top_per_group(
        scored, "segment", [F.desc("excess"), "item_id"], n_typical_items
    )
    profiles = typical_items.groupBy("segment", "segment_size").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id")))["item_id"].alias(
            "typical_items"
        )
    )
    return lookup_join(members, profiles, "segment").select(
        "user_id", *profiles.columns
    )


def _directions(factors: DataFrame, key: str, rank: int) -> DataFrame:
    """Normalize, mean-center and renormalize the factors. The mean only reflects popularity."""
    normalized = materialize(_normalize_factors(factors, key, rank))
    center = normalized.agg(aggregate_elementwise(F.avg, "embedding", rank)).scalar()
    centered = F.zip_with("embedding", "center", lambda x, mean: x - mean).alias(
        "factors"
    )
    return _normalize_factors(
        normalized.withColumn("center", center).select(key, centered), key, rank
    )


def _normalize_factors(factors: DataFrame, key: str, rank: int) -> DataFrame:
    scaled = F.transform("factors", lambda x: x / F.col("length"))
    fallback = F.array_repeat(F.lit(rank**-0.5), rank)
    unit_vector = F.when(F.col("length") > ZERO_TOLERANCE, scaled).otherwise(fallback)
    return factors.withColumn("length", length("factors")).select(
        key, unit_vector.alias("embedding")
    )


def _cluster_users(users: DataFrame, n_segments: int, seed: int) -> DataFrame:
    n_users = users.count()
    if n_users == 0:
        return users.select("user_id", F.lit(0).cast("bigint").alias("segment"))
    # Initial centroids are sampled per partition, so fix partitioning and order for reproducibility.
    features = (
        users.repartition(
            max(_MIN_PARTITIONS, n_users // _USERS_PER_PARTITION), "user_id"
        )
        .sortWithinPartitions("user_id")
        .select("user_id", array_to_vector("embedding").alias("features"))
    )
    model = KMeans(k=n_segments, seed=seed).fit(features)
    return model.transform(features).selectExpr(
        "user_id", "bigint(prediction) AS segment"
    )
