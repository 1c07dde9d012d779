"""Neighbor candidate pruning for users with large histories, for any similarity measure.

If two items are co-rated only by heavy users (those with large histories), their similarity is
determined by their *profiles*: those users' ratings and the item totals that the measure uses.
Items with the same profile are interchangeable, so profiles are compared instead of items. If the
remaining users co-rate an item with at most w others, the top ``n + w + 1`` items for its profile
include n that are co-rated only by heavy users, and no lower-ranked item can displace them.

Measures that ignore rating values have few profiles regardless of history length. Measures that
use them can have nearly as many profiles as items, in which case this gives no speedup.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alsoliked.functions.numeric import ranking_value
from alsoliked.operators.groups import lookup_join, running_totals
from alsoliked.operators.pairs import (
    ITEM_PAIR,
    MOMENTS,
    CoRatings,
    both_directions,
    item_totals,
)
from alsoliked.operators.products import tiled_join
from alsoliked.sources.scratch import materialize

Similarity = Callable[[DataFrame], DataFrame]


class ItemProfileGroups:
    """A rating matrix with its heavy users split out and their items grouped by profile."""

    def __init__(
        self, ratings: DataFrame, heavy_users: Sequence, totals: Sequence[str]
    ):
        self._others = ratings.where(~F.col("user_id").isin(*heavy_users))
        rating_cols = (
            F.max(F.when(F.col("user_id") == user, F.col("rating")))
            for user in heavy_users
        )
        items = item_totals(ratings, totals, F.array(*rating_cols).alias("given"))
        self._items = materialize(items.withColumnRenamed("item_id", "item"))

        heavy_user_items = self._items.where(F.exists("given", Column.isNotNull))
        self._members = heavy_user_items.select(
            "item", F.struct("given", *totals).alias("profile")
        )
        self._profiles = materialize(
            self._members.groupBy("profile").agg(
                F.min("item").alias("first"), F.count("*").alias("size")
            )
        )
        self.n_profiles = self._profiles.count()

    def statistics(
        self, similarity_fn: Similarity, n_neighbors: int, min_support: int
    ) -> DataFrame:
        """Return statistics for every ordered pair that may be in an item's top ``n_neighbors``.

        ``similarity_fn`` maps pair statistics to ``item_a, item_b, similarity, support``.
        """
        other_co_ratings = CoRatings(self._others, totals=())
        partner_counts = other_co_ratings.histories.partner_counts("item")
        candidates = self._lone_pairs(
            partner_counts, similarity_fn, n_neighbors, min_support
        )
        pairs = (
            both_directions(other_co_ratings.pairs())
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy(*ITEM_PAIR)
            .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in MOMENTS))
        )
        return self._completed(pairs).where(F.col("support") >= min_support)

    def _completed(self, pairs: DataFrame) -> DataFrame:
        """Add the item totals and the heavy users' contributions to the moments."""
        for side in "ab":
            items = self._items.toDF(
                *(f"{name}_{side}" for name in self._items.columns)
            )
            pairs = lookup_join(pairs, items, f"item_{side}", "left")
        sums = {}
        for name, term in MOMENTS.items():
            term_lambda = f"(x, y) -> nvl2(x + y, {term.format(x='x', y='y')}, 0)"
            contributions = F.expr(f"zip_with(given_a, given_b, {term_lambda})")
            sums[name] = F.reduce(contributions, F.col(name), lambda acc, x: acc + x)
        return pairs.withColumns(sums).drop("given_a", "given_b")

    def _lone_pairs(
        self,
        partner_counts: DataFrame,
        similarity_fn: Similarity,
        n_neighbors: int,
        min_support: int,
    ) -> DataFrame:
        """Pair each item with its profile's top candidates, up to a power-of-two rank cutoff."""
        members = lookup_join(self._members, self._profiles, "profile").select(
            "item", "first"
        )
        min_depth = F.zeroifnull("n_partners") + (n_neighbors + 1)
        members = materialize(
            running_totals(members, ["item"], "first", position=F.lit(1))
            .join(partner_counts, "item", "left")
            .select(
                "item",
                "first",
                "position",
                F.pow(2, F.ceil(F.log2(min_depth))).alias("depth"),
            )
        )
        rankings = self._rankings(similarity_fn, min_support)
        depths = members.selectExpr("first AS item_a", "depth").distinct()
        positions = F.explode(
            F.expr("sequence(1L, bigint(least(size, depth - stronger)))")
        )
        candidate_keys = (
            rankings.join(depths, "item_a")
            .where("stronger < depth")
            .select(
                F.concat_ws(":", "depth", "item_a").alias("list"),
                F.col("item_b").alias("first"),
                positions.alias("position"),
            )
        )
        candidates = lookup_join(
            candidate_keys.hint("merge"), members, ["first", "position"]
        )
        shortlists = materialize(candidates.selectExpr("list", "item AS item_b"))
        query_items = members.selectExpr(
            "concat_ws(':', depth, first) AS list", "item AS item_a"
        )
        return tiled_join(query_items, shortlists, "list", *ITEM_PAIR).where(
            "item_a != item_b"
        )

    def _rankings(self, similarity_fn: Similarity, min_support: int) -> DataFrame:
        """For each profile pair (a, b), count the items that a ranks above b as ``stronger``.

        Each profile is identified by its lowest item id.
        """
        profile_ratings = self._profiles.select(
            "first", F.posexplode("profile.given").alias("user", "x")
        )
        left, right = (
            profile_ratings.dropna().selectExpr("user", f"first AS {name}")
            for name in ITEM_PAIR
        )
        pairs = (
            tiled_join(left, right, "user", *ITEM_PAIR).select(*ITEM_PAIR).distinct()
        )
        zero_moments = {
            name: F.lit(0 if name == "support" else 0.0) for name in MOMENTS
        }
        statistics = self._completed(pairs.withColumns(zero_moments)).where(
            f"support >= {min_support}"
        )
        sizes = self._profiles.selectExpr("first AS item_b", "size")
        sort_keys = (ranking_value(F.col("similarity")), F.col("support"))
        running_window = Window.partitionBy("item_a").orderBy(
            *(key.desc() for key in sort_keys)
        )
        tie_window = Window.partitionBy("item_a", *sort_keys)
        n_ranked_above = F.sum("size").over(running_window) - F.sum("size").over(
            tie_window
        )
        return lookup_join(similarity_fn(statistics), sizes, "item_b").withColumn(
            "stronger", n_ranked_above
        )
