"""Threshold-based similarity search that avoids generating all pairs.

The longest histories produce nearly all co-ratings but contribute little to any item's vector. The
search orders users by history length and annotates each rating with its item's *tail*: the sum of
squared ratings from that user onward. Two tails give an upper bound on the rest of a dot product,
so co-ratings are skipped once that bound is a small fraction of what the threshold requires. Pairs
whose partial dot product covers the remainder become candidates, and only those are computed in
full. No pair at or above the threshold is missed. This is prefix filtering (Bayardo, Ma and
Srikant, "Scaling Up All Pairs Similarity Search", 2007).
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alsoliked.functions.measures import BUILT_IN_MEASURES
from alsoliked.functions.numeric import meets_threshold
from alsoliked.operators.graph import connected_components
from alsoliked.operators.groups import group_sizes, lookup_join, top_per_group
from alsoliked.operators.pairs import ITEM_PAIR, moments_of_pairs, pair_statistics
from alsoliked.operators.prepare import PAIR
from alsoliked.operators.products import (
    SizedGroups,
    reduce_rows,
    self_stripes,
    tiled_join,
)
from alsoliked.operators.similarity import (
    EDGE,
    nearest_neighbors,
    prune_edges,
    similarity_edges,
)
from alsoliked.sources.scratch import materialize

# Histories are ordered by length in log-scale buckets that each span a factor of 2 ** (1 / 8).
_LEVELS_PER_DOUBLING = 8

# Fraction of the required dot product that skipped co-ratings may contribute. A higher value means
# fewer co-ratings to sum and more candidates to verify; the result is the same.
SKIPPED_SHARE = 0.7

# Tolerance applied to bounds so that rounding errors cannot drop a pair exactly at the threshold.
_MARGIN = 1e-6

Bound = Callable[[Column, Column], Column]


def cosine_pairs(
    ratings: DataFrame,
    threshold: float,
    min_support: int = 1,
    recall_threshold: float | None = None,
) -> DataFrame:
    """Return the item pairs whose full-vector cosine similarity is at least ``threshold``.

    A higher ``recall_threshold`` makes the search cheaper but approximate: returned values are
    still exact, but pairs below that cosine may be missed.
    """
    search_threshold = _relax_threshold(
        threshold if recall_threshold is None else recall_threshold
    )
    pair_stats = _search(
        ratings,
        min_support,
        needed=lambda a, b: search_threshold * F.sqrt(a * b),
        attainable=lambda a, b: F.sqrt(a * b),
        min_tail_share=(SKIPPED_SHARE * search_threshold) ** 2,
    )
    return _apply_measure(pair_stats, "cosine").where(
        meets_threshold("similarity", threshold)
    )


def group_items_by_audience(ratings: DataFrame) -> DataFrame:
    """Group items with identical user sets, returning ``item_id, size, representative``.

    The representative is the group's lowest item id. Sets are compared by 128-bit fingerprints.
    """
    fingerprint = ["size", "_hash_0", "_hash_1"]
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(n), "user_id")).alias(f"_hash_{n}") for n in range(2)
    )
    items = ratings.groupBy("item_id").agg(F.count("*").alias("size"), *hashes)
    groups = items.groupBy(*fingerprint).agg(F.min("item_id").alias("representative"))
    return lookup_join(items, groups, fingerprint).select(
        "item_id", "size", "representative"
    )


def find_similar_audiences(
    ratings: DataFrame, threshold: float, min_support: int = 1, min_size: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the audience groups and the Tanimoto similarities between their representatives.

    Deduplicating items by audience keeps the cost from growing quadratically with the duplicates.
    """
    search_threshold = _relax_threshold(threshold)
    meets_min_size = F.col("size") >= max(min_size, min_support)
    groups = materialize(group_items_by_audience(ratings).where(meets_min_size))
    representatives = groups.where("item_id = representative")
    interactions = lookup_join(
        ratings.select(*PAIR), representatives, "item_id", "left_semi"
    )
    pair_stats = _search(
        materialize(interactions).withColumn("rating", F.lit(1.0)),
        min_support,
        needed=lambda a, b: search_threshold / (1 + search_threshold) * (a + b),
        attainable=F.least,
        min_tail_share=SKIPPED_SHARE * search_threshold,
    )
    return groups, _apply_measure(pair_stats, "tanimoto").where(
        F.col("similarity") >= threshold
    )


def tanimoto_neighbors(
    ratings: DataFrame, n_neighbors: int, threshold: float
) -> DataFrame:
    """Return each item's nearest neighbors with a Tanimoto similarity of at least ``threshold``."""
    if SizedGroups.store(ratings.select("user_id"), "user_id").large_keys():
        # All rare-item pairs in a very long history meet the threshold, but few rank in the top N.
        neighbors = nearest_neighbors(ratings, "tanimoto", n_neighbors, threshold)
        return neighbors.select(*EDGE, "similarity")

    groups, similarities = find_similar_audiences(ratings, threshold)
    # A group shares one neighbor list. Keep an extra entry because each member excludes itself.
    n_shared = n_neighbors + 1
    representatives = groups.where("item_id = representative")
    self_loops = representatives.selectExpr("item_id", "item_id", "1D", "size")
    neighbor_groups = prune_edges(
        similarity_edges(similarities).union(self_loops), n_shared
    )
    first_members = (
        top_per_group(groups, "representative", ["item_id"], n_shared)
        .groupBy(F.col("representative").alias("neighbor_id"))
        .agg(F.collect_list("item_id").alias("members"))
    )
    neighbor_items = lookup_join(neighbor_groups, first_members, "neighbor_id")
    entries = F.sort_array(
        F.collect_list(F.struct("rank", "neighbor_id", "similarity"))
    )
    shared_lists = (
        prune_edges(
            neighbor_items.withColumn("neighbor_id", F.explode("members")), n_shared
        )
        .groupBy(F.col("item_id").alias("representative"))
        .agg(entries.alias("near"))
    )
    without_self = F.filter(
        "near", lambda entry: entry["neighbor_id"] != F.col("item_id")
    )
    item_lists = lookup_join(groups, shared_lists, "representative")
    return item_lists.select(
        "item_id", F.inline(F.slice(without_self, 1, n_neighbors))
    ).drop("rank")


def build_overlap_edges(
    ratings: DataFrame, threshold: float, min_support: int = 1, min_size: int = 1
) -> DataFrame:
    """Build edges with the same connected components as all pairs meeting the Tanimoto threshold.

    Items with identical audiences are linked to their representative instead of to each other.
    """
    groups, similarities = find_similar_audiences(
        ratings, threshold, min_support, min_size
    )
    duplicate_edges = groups.where("item_id != representative").select(
        "representative", "item_id"
    )
    return similarities.select(*ITEM_PAIR).union(duplicate_edges).toDF(*EDGE)


def similar_users(ratings: DataFrame, threshold: float, min_items: int) -> DataFrame:
    """Return all pairs ``user_a < user_b`` whose item sets meet the Tanimoto ``threshold``."""
    groups, similarities = find_similar_audiences(
        _transpose(ratings), threshold, 1, min_items
    )
    duplicates = groups.where("item_id != representative")
    self_pairs = duplicates.select(
        "representative", "representative", F.lit(1.0), "size"
    )
    group_pairs = similarities.union(self_pairs.toDF(*similarities.columns).distinct())

    def join_members(pairs: DataFrame, side: str, pair_id: str) -> DataFrame:
        members = groups.select("representative", "item_id").toDF(f"item_{side}", side)
        return tiled_join(materialize(pairs), members, f"item_{side}", pair_id, side)

    user_pairs = join_members(join_members(group_pairs, "a", "item_b"), "b", "a")
    is_canonical_pair = (F.col("item_a") != F.col("item_b")) | (F.col("a") < F.col("b"))
    return user_pairs.where(is_canonical_pair).select(
        F.least("a", "b").alias("user_a"),
        F.greatest("a", "b").alias("user_b"),
        F.col("support").alias("n_common"),
        F.col("similarity").alias("overlap"),
    )


def find_account_rings(
    ratings: DataFrame, threshold: float, min_items: int
) -> DataFrame:
    """Find the connected components of ``similar_users``, with ``ring_id`` and ``ring_size``.

    ``ring_id`` is the component's lowest user id. Returns one row per user rather than per pair.
    """
    edges = materialize(
        build_overlap_edges(_transpose(ratings), threshold, min_size=min_items)
    )
    vertices = edges.select(F.explode(F.array(*EDGE)).alias("item_id")).distinct()
    return connected_components(vertices, edges).toDF("user_id", "ring_id", "ring_size")


def _transpose(ratings: DataFrame) -> DataFrame:
    return ratings.select(*PAIR).toDF(*reversed(PAIR))


def _relax_threshold(threshold: float) -> float:
    if not _MARGIN < threshold <= 1:
        raise ValueError(
            f"the threshold must be above {_MARGIN} and at most 1, got {threshold!r}"
        )
    return threshold - _MARGIN


def _apply_measure(pair_stats: DataFrame, measure: str) -> DataFrame:
    similarity = BUILT_IN_MEASURES[measure].column().alias("similarity")
    return pair_stats.select(*ITEM_PAIR, similarity, "support")


def _with_tails(ratings: DataFrame) -> DataFrame:
    """Annotate each rating with its item's ``count``, ``squares`` and ``tail``."""
    level = F.floor(F.log2("size") * _LEVELS_PER_DOUBLING).alias("level")
    user_levels = group_sizes(ratings, "user_id", "size").select("user_id", level)
    ratings_with_level = lookup_join(ratings, user_levels, "user_id", "left")
    level_totals = ratings_with_level.groupBy("item_id", "level").agg(
        F.count("*").alias("count"),
        F.sum(F.col("rating") * F.col("rating")).alias("squares"),
    )
    item_window = Window.partitionBy("item_id")
    tails = level_totals.select(
        "item_id",
        "level",
        F.sum("count").over(item_window).alias("count"),
        F.sum("squares").over(item_window).alias("squares"),
        F.sum("squares").over(item_window.orderBy(F.desc("level"))).alias("tail"),
    )
    return lookup_join(ratings_with_level, tails, ["item_id", "level"]).drop("level")


def _search(
    ratings: DataFrame,
    min_support: int,
    needed: Bound,
    attainable: Bound,
    min_tail_share: float,
) -> DataFrame:
    """Compute full statistics for all pairs that could reach the required dot product.

    Given two squared norms, ``needed`` returns the required dot product and ``attainable`` returns
    an upper bound on the actual one. Ratings whose tail is below ``min_tail_share`` of their item's
    squared norm are pruned up front, since they would be skipped in every pair.
    """
    is_in_prefix = (
        (F.col("tail") >= min_tail_share * F.col("squares"))
        & (F.col("count") >= min_support)
        & (F.col("rating") != 0)
    )
    prefixes = materialize(_with_tails(ratings).where(is_in_prefix))
    histories = SizedGroups.store(
        prefixes.withColumnRenamed("item_id", "item"), "user_id"
    )
    if histories.dominant_key is not None and min_support > 1:
        # One history still dominates after prefix filtering; pruning by support removes more of it.
        return pair_statistics(ratings, min_support)

    squared_norms = (F.col("squares_a"), F.col("squares_b"))
    passes_bounds = (
        (F.col("item_a") < F.col("item_b"))
        & (attainable(*squared_norms) >= needed(*squared_norms))
        & (
            attainable(F.col("tail_a"), F.col("tail_b"))
            >= SKIPPED_SHARE * needed(*squared_norms)
        )
    )

    def select_candidates(terms: DataFrame) -> DataFrame:
        total_cols = (
            f"{name}_{side}" for name in ("count", "squares") for side in "ab"
        )
        partial_sums = (
            terms.where(passes_bounds)
            .groupBy(*ITEM_PAIR)
            .agg(
                F.expr("sum(rating_a * rating_b) AS kept"),
                *(F.max(c).alias(c) for c in total_cols),
            )
        )
        return partial_sums.where(
            F.col("kept") >= (1 - SKIPPED_SHARE) * needed(*squared_norms)
        ).drop("kept")

    load_estimate = prefixes.selectExpr("item_id AS item_a")
    stripes = self_stripes(histories, "item", ascending=True)
    pairs = materialize(
        reduce_rows(stripes, "item_a", load_estimate, select_candidates)
    )
    return moments_of_pairs(pairs, ratings).where(F.col("support") >= min_support)
