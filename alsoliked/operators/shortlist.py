"""Candidate pair pruning for skewed data in which one user's history dominates.

For an item a in that history, the items that share no other user with it rank in an order that is
independent of a: by ``pull`` (their similarity to an item that no other user rated), then by id.
If other users pair a with at most w items, the first ``n + w + 1`` items in that order include n
that share only the dominant user, and no later one can outrank them. Pairing a with only these
candidates keeps the cost proportional to that of all other users combined, and the results exact.

Rankings compare rounded values, so for some a the first excluded item may tie with the last
included one, and a negative rating reverses the order. Such items fall back to pairing with the
full history.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.measures import Measure, PairStatistics
from alsoliked.functions.numeric import ranking_value
from alsoliked.operators.groups import lookup_join, running_totals
from alsoliked.operators.pairs import TOTALS
from alsoliked.operators.products import (
    SizedGroups,
    Stripes,
    add_side_suffix,
    build_stripes,
)
from alsoliked.sources.scratch import materialize

_PROFILE = ("rating", *TOTALS)


def shortlisted_pairs(
    history: DataFrame, others: SizedGroups, measure: Measure, n_neighbors: int
) -> Stripes:
    """Build stripes of candidate pairs in the dominant ``history`` for a ``common_order`` measure.

    Shortlist sizes are rounded up to powers of two so items with the same ``level`` can share one.
    """
    max_level = math.ceil(math.log2(history.count()))
    unit = F.struct(*(F.lit(1.0).alias(name) for name in _PROFILE))
    # The history only has columns for the totals that the measure uses.
    fields = (
        name if name in history.columns else unit[name].alias(name) for name in _PROFILE
    )
    profiled = history.withColumn("profile", F.struct(*fields))
    base_similarity = _dominant_user_similarity(measure, unit, F.col("profile"))
    ranked = _rank_by_pull(profiled.withColumn("pull", base_similarity))

    by_level = ranked.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(max_level)))
    )
    within_cutoff = F.expr("stronger < pow(2, level)")
    # Keep up to 2**level items per included pull value, since higher values may tie after rounding.
    shortlists = by_level.where(within_cutoff).where(
        "position - stronger <= pow(2, level)"
    )
    cutoffs = by_level.groupBy("level").agg(
        F.min_by("profile", F.when(within_cutoff, F.col("pull"))).alias("last_in"),
        F.max_by("profile", F.when(~within_cutoff, F.col("pull"))).alias("first_out"),
    )

    n_candidates = F.zeroifnull("n_partners") + (n_neighbors + 1)
    level = F.least(F.floor(F.log2(n_candidates)) + 1, F.lit(max_level)).cast("int")
    items = profiled.join(others.partner_counts("item"), "item", "left").withColumn(
        "level", level
    )
    last_included, first_excluded = (
        ranking_value(
            _dominant_user_similarity(measure, F.col("profile"), F.col(boundary))
        )
        for boundary in ("last_in", "first_out")
    )
    can_prune = F.col("first_out").isNull() | (last_included > first_excluded)
    safe_level = F.when(can_prune, F.col("level")).otherwise(max_level)
    items = materialize(
        lookup_join(items, cutoffs, "level").withColumn("level", safe_level)
    )

    left = add_side_suffix(items.select("level", *history.columns), "level", "a")
    right = add_side_suffix(shortlists.select("level", *history.columns), "level", "b")
    return build_stripes(left, right, "level", "item_a", "item_b").drop("level")


def _rank_by_pull(items: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` and ``stronger``, the number of items with a higher ``pull``."""
    numbered = materialize(
        running_totals(items, [F.desc("pull"), "item"], position=F.lit(1))
    )
    rank_offsets = numbered.groupBy("pull").agg(
        (F.min("position") - 1).alias("stronger")
    )
    return materialize(lookup_join(numbered, rank_offsets, "pull"))


def _dominant_user_similarity(
    measure: Measure, profile_a: Column, profile_b: Column
) -> Column:
    """Return the similarity of two items co-rated only by the dominant user."""
    x, y = profile_a["rating"], profile_b["rating"]
    totals = (profile[name] for name in TOTALS for profile in (profile_a, profile_b))
    statistics = PairStatistics(
        F.lit(1), x, y, x * x, y * y, x * y, *totals, n_users=F.lit(None)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return measure.formula(statistics) + 0.0
