"""Approximate aggregations using mergeable sketches, with bounded memory per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.dates import utc_year
from alsoliked.functions.numeric import pair_count, total
from alsoliked.operators.groups import group_sizes, lookup_join, union_all
from alsoliked.operators.prepare import has_ids

# 2**13 HyperLogLog registers: a standard error near 1.2%, in at most 8 KB. Small sets stay exact.
_REGISTER_BITS = 13

# Approximate quantiles have a relative rank error of at most 1/20,000.
_QUANTILE_ACCURACY = 20_000


def estimate_item_reach(rating_log: DataFrame) -> DataFrame:
    """Count rows and approximate distinct users per item, by UTC year and overall (``all``)."""
    year = F.when(
        F.col("rated_at").isNotNull(), F.format_string("%04d", utc_year("rated_at"))
    )
    user_sketch = F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("users")
    by_year = (
        rating_log.where(has_ids())
        .groupBy("item_id", year.alias("year"))
        .agg(F.count("*").alias("n_rows"), user_sketch)
    )
    periods = by_year.selectExpr(
        "*", "explode(array_compact(array(year, 'all'))) AS period"
    )
    return periods.groupBy("item_id", "period").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )


def estimate_size_quantiles(ratings: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Compute approximate quantiles of items per user and of users per item."""
    sizes = union_all(
        group_sizes(ratings, f"{side}_id", "size").select(
            F.lit(side).alias("side"), "size"
        )
        for side in ("user", "item")
    )
    probabilities = [permille / 1000 for permille in permilles]
    quantiles = F.percentile_approx("size", probabilities, _QUANTILE_ACCURACY).alias(
        "quantiles"
    )
    summary = sizes.groupBy("side").agg(F.count("*").alias("n_values"), quantiles)
    labelled = F.arrays_zip(F.lit(list(permilles)).cast("array<bigint>"), "quantiles")
    rows = summary.select(
        "side", "n_values", F.inline(labelled).alias("permille", "approx_size")
    )
    return rows.select("side", "permille", "n_values", "approx_size")


def estimate_model_size(ratings: DataFrame) -> DataFrame:
    """Estimate the number of co-rated item pairs without generating them.

    The items co-rated with an item are the union of its users' histories, so merging one sketch
    per history counts them in time linear in the number of ratings (Cohen, "Structure Prediction
    and Computation of Sparse Matrix Products", 1998).
    """
    histories = ratings.groupBy("user_id").agg(
        F.count("*").alias("size"),
        F.hll_sketch_agg("item_id", _REGISTER_BITS).alias("items"),
    )
    n_others = F.col("size") - 1
    estimate = F.hll_sketch_estimate(F.hll_union_agg("items")) - 1
    item_stats = (
        lookup_join(ratings, histories, "user_id", "left")
        .groupBy("item_id")
        .agg(
            F.sum(n_others).alias("co_ratings"),
            F.least(F.greatest(estimate, F.max(n_others)), F.sum(n_others)).alias(
                "partners"
            ),
        )
    )
    n_items = F.count("*")
    return item_stats.agg(
        n_items.alias("n_items"),
        F.shiftright(total("co_ratings"), 1).alias("n_co_ratings"),
        F.least(F.shiftright(total("partners"), 1), pair_count(n_items)).alias(
            "approx_pairs"
        ),
    )
