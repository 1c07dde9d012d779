"""History truncation and sampling, which trade exactness for a smaller model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.hashing import sampling_hash
from alsoliked.joins import with_join_hint
from alsoliked.operators.groups import group_sizes, top_per_group
from alsoliked.sources.scratch import materialize

DEFAULT_LIMIT = 500
DEFAULT_SEED = 42


def cap_history(ratings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Keep each user's ``limit`` ratings with the lowest item ids."""
    return top_per_group(ratings, "user_id", ["item_id"], limit, "_rank").drop("_rank")


def recent_history(ratings: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Keep each user's latest ``limit`` ratings by ``rated_at`` and add a ``recency_rank``."""
    order = [F.desc_nulls_last("rated_at"), "item_id"]
    return top_per_group(ratings, "user_id", order, limit, "recency_rank")


def strongest_preferences(ratings: DataFrame, limit: int) -> DataFrame:
    """Keep each user's top ``limit`` ratings by absolute value."""
    order = [F.abs("rating").desc(), "item_id"]
    return top_per_group(ratings, "user_id", order, limit, "_rank").drop("_rank")


def sample_history(
    ratings: DataFrame, limit: int = DEFAULT_LIMIT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``limit`` ratings per user, keeping shorter histories in full."""
    hashed_df = ratings.withColumn("_draw", F.unhex(sampling_hash(seed)))
    return _lowest_draws(hashed_df, "user_id", "item_id", limit).drop("_draw")


def downsample_matrix(
    ratings: DataFrame,
    limit: int = DEFAULT_LIMIT,
    seed: int = DEFAULT_SEED,
    *,
    independent_draws: bool = False,
) -> DataFrame:
    """Downsample to at most ``limit`` ratings per user, then per item.

    By default both passes use the same hash per rating, which biases the item pass toward ratings
    sampled in the user pass. With ``independent_draws``, the item pass is also uniform.
    """
    user_sample = _sample_groups(ratings, "user_id", "item_id", limit, seed)
    item_seed = f"{seed}:items" if independent_draws else seed
    return _sample_groups(user_sample, "item_id", "user_id", limit, item_seed)


def _sample_groups(
    rows: DataFrame, key: str, other: str, limit: int, seed: int | str
) -> DataFrame:
    """Sample up to ``limit`` rows per group.

    Sampling hashes are incompressible, so only groups above the limit are hashed and shuffled.
    """
    sizes = group_sizes(rows, key, "_size")
    large_keys = materialize(
        sizes.where(F.col("_size") > limit).selectExpr(f"{key} AS _large")
    )
    lookup_df = with_join_hint(large_keys, large_keys.count())
    join_condition = F.expr(f"{key} <=> _large")
    hashed_df = rows.join(lookup_df, join_condition, "left_semi").withColumn(
        "_draw", F.unhex(sampling_hash(seed))
    )
    sampled_df = _lowest_draws(hashed_df, key, other, limit).drop("_draw")
    return rows.join(lookup_df, join_condition, "left_anti").unionByName(sampled_df)


def _lowest_draws(drawn: DataFrame, key: str, other: str, limit: int) -> DataFrame:
    return top_per_group(drawn, key, ["_draw", other], limit, "_rank").drop("_rank")
