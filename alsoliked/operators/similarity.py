"""Item-to-item similarities and top-N neighbor lists."""

from collections.abc import Iterator, Sequence
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.measures import (
    ARRAY_FORMULAS,
    Measure,
    MeasureLike,
    resolve_measure,
)
from alsoliked.functions.numeric import (
    RANKING_SCALE,
    desc_rounded,
    safe_divide,
    meets_threshold,
)
from alsoliked.joins import with_join_hint
from alsoliked.operators.blocks import BlockReducer, Cells
from alsoliked.operators.groups import lookup_join, top_per_group, union_all
from alsoliked.operators.lookalikes import ItemProfileGroups
from alsoliked.operators.pairs import (
    ITEM_PAIR,
    MOMENTS,
    TOTALS,
    CoRatings,
    both_directions,
    count_users,
)
from alsoliked.operators.prepare import center_ratings
from alsoliked.operators.sampling import cap_history
from alsoliked.operators.shortlist import shortlisted_pairs
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

EDGE = ["item_id", "neighbor_id"]

_COUNTS = {"support", "count_a", "count_b", "n_users"}

# Approximate cost of comparing two profiles, relative to generating one co-rating.
_PROFILE_COST = 4


def item_similarities(
    ratings: DataFrame,
    measure: MeasureLike,
    threshold: float | None = None,
    min_support: int = 1,
) -> DataFrame:
    """Compute the similarity of every pair ``item_a < item_b`` that meets ``min_support``."""
    measure = resolve_measure(measure)
    pairs = _build_co_ratings(ratings, measure).pairs(min_support, measure.inputs())
    return filter_similarities(
        _apply_measure(pairs, measure, count_users(ratings).scalar()), threshold
    )


def similarities_of_items(
    ratings: DataFrame,
    items: DataFrame,
    measure: MeasureLike,
    min_support: int = 1,
    max_history: int | None = None,
) -> DataFrame:
    """Return unpruned edges from ``items`` to all other items, without computing any other pair.

    Only user histories containing one of ``items`` are rewritten, capped at ``max_history`` if
    set. Other histories are read only for the item-level statistics that the measure requires.
    """
    measure = resolve_measure(measure)
    can_prefilter = measure.inputs() <= set(MOMENTS) and measure.center_on != "item_id"
    if can_prefilter:
        ratings = _filter_histories_with_items(ratings, items)
    if max_history is not None:
        ratings = materialize(cap_history(ratings, max_history))
    score_pairs = partial(
        _apply_measure, measure=measure, n_users=count_users(ratings).scalar()
    )
    co_ratings = _build_co_ratings(ratings, measure, None if can_prefilter else items)
    return _as_edges(co_ratings.rows(score_pairs, min_support=min_support, items=items))


def nearest_neighbors(
    ratings: DataFrame,
    measure: MeasureLike,
    n_neighbors: int,
    threshold: float | None = None,
    min_support: int = 1,
    n_users: Column | int | None = None,
) -> DataFrame:
    """Return each item's most similar other items. The relation is not necessarily symmetric.

    If ``ratings`` is a sample, pass the user count of the full dataset as ``n_users``.
    """
    require_positive(n_neighbors=n_neighbors, min_support=min_support)
    measure = resolve_measure(measure)
    n_users = (
        count_users(ratings).scalar()
        if n_users is None
        else F.lit(n_users).cast("bigint")
    )

    def score_and_prune(statistics: DataFrame) -> DataFrame:
        similarities = filter_similarities(
            _apply_measure(statistics, measure, n_users), threshold
        )
        return prune_edges(_as_edges(similarities), n_neighbors)

    co_ratings = _build_co_ratings(ratings, measure)
    if profile_groups := _group_items_by_profile(co_ratings, measure, min_support):
        score_pairs = partial(_apply_measure, measure=measure, n_users=n_users)
        return score_and_prune(
            profile_groups.statistics(score_pairs, n_neighbors, min_support)
        )
    reducer = _build_neighbor_reducer(
        co_ratings, [(measure, min_support)], n_neighbors, threshold
    )
    if reducer is not None:
        return co_ratings.rows(
            score_and_prune,
            min_support=min_support,
            keeps_little=True,
            in_blocks=reducer,
        )
    if min_support > 1:
        # Most pairs have support 1, so it is cheaper to aggregate half the matrix and mirror it.
        return score_and_prune(
            both_directions(co_ratings.pairs(min_support, measure.inputs()))
        )
    shortlist = partial(shortlisted_pairs, measure=measure, n_neighbors=n_neighbors)
    return co_ratings.rows(
        score_and_prune,
        shortlist=shortlist if measure.common_order else None,
        keeps_little=True,
    )


def neighbor_variants(
    ratings: DataFrame, variants: Sequence[tuple[MeasureLike, int]], n_neighbors: int
) -> DataFrame:
    """Compute neighbor lists for each ``(measure, min_support)`` pair, indexed by ``variant``.

    Variants share a single pass over the co-ratings. They are computed separately if a measure
    centers the ratings, or if large user histories require variant-specific skew handling.
    """
    variants = [
        (resolve_measure(measure), min_support) for measure, min_support in variants
    ]
    co_ratings = CoRatings(ratings)
    if co_ratings.histories.large_keys() or any(
        measure.center_on for measure, _ in variants
    ):
        models = (
            nearest_neighbors(ratings, m, n_neighbors, min_support=s)
            for m, s in variants
        )
        return union_all(
            model.selectExpr(f"{n} AS variant", "*") for n, model in enumerate(models)
        )

    n_users = count_users(ratings).scalar()
    stack_args = []
    for variant_id, (measure, min_support) in enumerate(variants):
        has_min_support = F.col("support") >= min_support
        stack_args += [F.lit(variant_id), F.when(has_min_support, measure.column())]
    stacked = F.stack(F.lit(len(variants)), *stack_args).alias("variant", "similarity")

    def score_and_prune(statistics: DataFrame) -> DataFrame:
        edges = statistics.withColumn("n_users", n_users).select(
            *ITEM_PAIR, "support", stacked
        )
        return prune_edges(_as_edges(edges.dropna()), n_neighbors, ["variant"])

    reducer = _build_neighbor_reducer(co_ratings, variants, n_neighbors)
    return co_ratings.rows(score_and_prune, keeps_little=True, in_blocks=reducer)


def filter_similarities(
    similarities: DataFrame, threshold: float | None = None, min_support: int = 1
) -> DataFrame:
    """Keep pairs that meet ``threshold`` and ``min_support``. Both bounds are inclusive."""
    if min_support > 1:
        similarities = similarities.where(F.col("support") >= min_support)
    if threshold is not None:
        similarities = similarities.where(meets_threshold("similarity", threshold))
    return similarities


def similarity_edges(similarities: DataFrame) -> DataFrame:
    """Expand each pair into two directed edges. Assumes a symmetric measure."""
    return _as_edges(both_directions(similarities))


def prune_edges(
    edges: DataFrame, n_neighbors: int, within: Sequence[str] = ()
) -> DataFrame:
    """Keep and rank each item's top edges, breaking ties by higher support, then lower id.

    ``within`` lists extra grouping columns for tables that hold multiple models.
    """
    order = [desc_rounded("similarity"), F.desc("support"), "neighbor_id"]
    top_edges = top_per_group(edges, ["item_id", *within], order, n_neighbors)
    return top_edges.select(*within, *EDGE, "rank", "similarity", "support")


def neighbor_pairs(neighbors: DataFrame) -> DataFrame:
    """Deduplicate directed neighbor edges into undirected pairs ``item_a < item_b``."""
    pair = (F.least(*EDGE).alias("item_a"), F.greatest(*EDGE).alias("item_b"))
    return neighbors.groupBy(*pair).agg(F.max("similarity").alias("similarity"))


def _as_edges(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed(dict(zip(ITEM_PAIR, EDGE, strict=True)))


def _build_neighbor_reducer(
    co_ratings: CoRatings,
    variants: Sequence[tuple[Measure, int]],
    n_neighbors: int,
    threshold: float | None = None,
) -> BlockReducer | None:
    """Build a vectorized equivalent of ``prune_edges`` for large matrices.

    Returns None if the matrix is unsuitable for array processing or a measure has no NumPy formula.
    """
    formulas = [
        (ARRAY_FORMULAS.get(measure.formula), support) for measure, support in variants
    ]
    if not (co_ratings.suits_arrays and all(formula for formula, _ in formulas)):
        return None
    inputs = set().union(*(measure.inputs() for measure, _ in variants))
    totals = inputs - set(MOMENTS)
    sums = (inputs & set(MOMENTS)) - {"support"}

    def select_top_neighbors(cells: Cells) -> Iterator[tuple]:
        statistics = {name: cells.constant(name) for name in totals}
        if sums:
            x = cells.terms("rating_a")
            y = cells.terms("rating_b")
            factors = {"sum_xx": (x, x), "sum_yy": (y, y), "sum_xy": (x, y)}
            statistics |= {
                name: cells.sum(np.multiply(*factors[name])) for name in sums
            }
        pair = SimpleNamespace(support=cells.n_terms, **statistics)
        off_diagonal = cells.column != cells.constant("_own_column")
        for variant_id, (formula, min_support) in enumerate(formulas):
            similarity = formula(pair)
            eligible = off_diagonal & (pair.support >= min_support)
            if threshold is not None:
                eligible &= (
                    np.rint(similarity * RANKING_SCALE) / RANKING_SCALE >= threshold
                )
            indices, ranks = cells.best(similarity, eligible, n_neighbors, pair.support)
            values = {
                "similarity": similarity[indices],
                "support": pair.support[indices],
            }
            yield indices, {
                "variant": np.full(len(indices), variant_id),
                "rank": ranks,
                **values,
            }

    input_cols = sorted(totals) + (["rating_a", "rating_b"] if sums else [])
    left, right = (
        [name for name in input_cols if name.endswith(side)] for side in ("_a", "_b")
    )
    return BlockReducer("item_b", left, right, EDGE, select_top_neighbors)


def _filter_histories_with_items(ratings: DataFrame, items: DataFrame) -> DataFrame:
    """Return all ratings of users who rated any of ``items``.

    With small key sets, this takes two scans of ``ratings`` without shuffling it.
    """

    def semi_join(keys: DataFrame) -> DataFrame:
        return lookup_join(
            ratings, with_join_hint(keys, keys.count()), keys.columns, "left_semi"
        )

    return semi_join(
        materialize(semi_join(items.select("item_id")).select("user_id").distinct())
    )


def _build_co_ratings(
    ratings: DataFrame, measure: Measure, items: DataFrame | None = None
) -> CoRatings:
    """Build co-ratings preprocessed for ``measure``, from all histories or those with ``items``."""
    if measure.center_on is not None:
        ratings = materialize(center_ratings(ratings, measure.center_on))
    inputs = measure.inputs()
    if inputs <= _COUNTS:
        # Unused values would still be shuffled, and one extreme value would disable block reduction.
        ratings = ratings.withColumn("rating", F.lit(1.0))
    totals = [name for name in TOTALS if inputs & {f"{name}_a", f"{name}_b"}]

    def to_co_ratings(df: DataFrame) -> CoRatings:
        return CoRatings(
            df,
            totals,
            None if items is None else _filter_histories_with_items(df, items),
        )

    co_ratings = to_co_ratings(ratings)
    if not (measure.scale_free and co_ratings.has_extreme_ratings):
        return co_ratings
    max_abs = ratings.groupBy("item_id").agg(F.max(F.abs("rating")).alias("largest"))
    scaled = safe_divide(F.col("rating"), F.col("largest"))
    return to_co_ratings(
        materialize(
            lookup_join(ratings, max_abs, "item_id").withColumn("rating", scaled)
        )
    )


def _group_items_by_profile(
    co_ratings: CoRatings, measure: Measure, min_support: int
) -> ItemProfileGroups | None:
    """Group items in large histories by profile, or return None if another strategy is better."""
    skewed_users = co_ratings.histories.large_keys()
    has_fast_path = len(skewed_users) == 1 and (measure.common_order or min_support > 1)
    if not skewed_users or has_fast_path:
        return None
    groups = ItemProfileGroups(co_ratings.ratings, skewed_users, co_ratings.totals)
    return (
        groups
        if _PROFILE_COST * groups.n_profiles**2 < co_ratings.histories.n_terms
        else None
    )


def _apply_measure(
    statistics: DataFrame, measure: Measure, n_users: Column
) -> DataFrame:
    similarity = measure.column().alias("similarity")
    return statistics.withColumn("n_users", n_users).select(
        *ITEM_PAIR, similarity, "support"
    )
