"""Baseline predictor: the global mean plus damped user and item biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.operators.groups import lookup_join, union_all
from alsoliked.operators.prepare import PAIR
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

_ITERATIONS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class Biases:
    """The global mean rating and tables of ``<id>, n_ratings, bias`` for users and items."""

    global_mean: float
    users: DataFrame
    items: DataFrame

    def with_baseline(self, pairs: DataFrame) -> DataFrame:
        """Add ``baseline`` and a ``known`` flag, true when both the user and item have a bias."""
        users = self.users.select("user_id", F.col("bias").alias("_user_bias"))
        items = self.items.select("item_id", F.col("bias").alias("_item_bias"))
        joined = lookup_join(
            lookup_join(pairs, users, "user_id", "left"), items, "item_id", "left"
        )
        baseline = (
            self.global_mean + F.zeroifnull("_user_bias") + F.zeroifnull("_item_bias")
        )
        is_known = F.col("_user_bias").isNotNull() & F.col("_item_bias").isNotNull()
        return joined.select(
            *pairs.columns, is_known.alias("known"), baseline.alias("baseline")
        )

    def as_table(self) -> DataFrame:
        """Union the user and item biases as ``side, entity_id, n_ratings, bias, global_mean``."""
        return union_all(
            biases.select(
                F.lit(side).alias("side"),
                F.col(f"{side}_id").alias("entity_id"),
                "n_ratings",
                "bias",
                F.lit(self.global_mean).alias("global_mean"),
            )
            for side, biases in (("user", self.users), ("item", self.items))
        )


def fit_biases(ratings: DataFrame, sweeps: int = 10, damping: float = 5.0) -> Biases:
    """Alternately fit item and user biases for ``sweeps`` iterations, starting from zero.

    ``damping`` acts like that many extra ratings with zero residual, which shrinks the bias
    towards zero for users and items with few ratings.
    """
    require_positive(sweeps=sweeps)
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
    residuals = ratings.select(*PAIR, (F.col("rating") - global_mean).alias("residual"))
    n_ratings = F.count("*")
    bias = F.sum(F.col("residual") - F.col("bias")) / (n_ratings + damping)
    agg_exprs = (n_ratings.alias("n_ratings"), bias.alias("bias"))

    def refit(key: str, fixed_biases: DataFrame, join_key: str) -> DataFrame:
        return (
            lookup_join(residuals, fixed_biases, join_key, "left")
            .groupBy(key)
            .agg(*agg_exprs)
        )

    items = residuals.withColumn("bias", F.lit(0.0)).groupBy("item_id").agg(*agg_exprs)
    for iteration in range(1, sweeps):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            items = materialize(items)
        items = refit("item_id", refit("user_id", items, "item_id"), "user_id")
    items = materialize(items)
    return Biases(global_mean, materialize(refit("user_id", items, "item_id")), items)
