"""Exact data profiling reports for validating inputs and sizing a job before running it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alsoliked.functions.numeric import pair_count, total
from alsoliked.operators.groups import (
    group_sizes,
    lookup_join,
    running_totals,
    union_all,
)
from alsoliked.operators.pairs import item_totals
from alsoliked.operators.prepare import (
    PAIR,
    clean_ratings_with_counts,
    is_valid_rating,
    resolved_rating,
)
from alsoliked.sources.scratch import materialize


def line_status_counts(parsed_lines: DataFrame) -> DataFrame:
    """Count ``n_lines`` per file and status, along with their ``share`` of the file."""
    counts = group_sizes(parsed_lines, ["file_name", "status"], "n_lines")
    lines_per_file = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return counts.withColumn("share", F.col("n_lines") / lines_per_file)


def rule_list_report(
    rule_lists: Mapping[str, DataFrame], log: DataFrame, opposed: tuple[str, str]
) -> DataFrame:
    """Return one row of data quality counts per rule list.

    An entry is unknown if any of its ids is missing from the rating ``log``, and conflicting if it
    appears in both ``opposed`` lists.
    """
    known_ids = {
        key: log.select(key, F.lit(True).alias(f"_known_{key}")).distinct()
        for key in PAIR
    }
    left_pairs, right_pairs = (
        rule_lists[name].select(*PAIR).distinct() for name in opposed
    )
    n_conflicts = left_pairs.join(right_pairs, PAIR).agg(F.count("*")).scalar()

    def profile_list(name: str, df: DataFrame) -> DataFrame:
        entries = group_sizes(df, df.columns, "_copies")
        is_complete = F.lit(True)
        is_unknown = F.lit(False)
        for key in df.columns:
            entries = lookup_join(entries, known_ids[key], key, "left")
            is_complete &= F.col(key).isNotNull()
            is_unknown |= F.col(f"_known_{key}").isNull()
        counts = entries.agg(
            total("_copies").alias("n_rows"),
            total(F.when(~is_complete, F.col("_copies"))).alias("n_incomplete"),
            F.count_if(is_complete).alias("n_entries"),
            F.count_if(is_complete & is_unknown).alias("n_unknown"),
        )
        conflicts = n_conflicts if name in opposed else F.lit(0).cast("bigint")
        return counts.select(
            F.lit(name).alias("list_name"), "*", conflicts.alias("n_conflicts")
        )

    return union_all(profile_list(name, df) for name, df in rule_lists.items())


def find_duplicate_ratings(log: DataFrame) -> DataFrame:
    """The pairs rated more than once, with the rating that each repeat policy would keep."""
    resolved_cols = (
        resolved_rating(policy).alias(f"{policy}_rating")
        for policy in ("max", "mean", "latest")
    )
    counts = (
        F.count("*").alias("n_rows"),
        F.count_distinct("rating").alias("n_values"),
    )
    return (
        log.where(is_valid_rating())
        .groupBy(*PAIR)
        .agg(*counts, *resolved_cols)
        .where(F.col("n_rows") > 1)
    )


def matrix_summary(log: DataFrame) -> DataFrame:
    """Return one row with the size, density and co-rating count of the log's rating matrix."""
    ratings = materialize(clean_ratings_with_counts(log))
    user_stats = ratings.groupBy("user_id").agg(
        F.count("*").alias("size"),
        F.sum("rating").alias("sum"),
        F.sum("n_lines").alias("lines"),
    )
    totals = user_stats.agg(
        total("lines").alias("n_valid"),
        total("size").alias("n_ratings"),
        F.count("*").alias("n_users"),
        F.try_divide(F.sum("sum"), F.sum("size")).alias("mean_rating"),
        total(pair_count(F.col("size"))).alias("n_co_ratings"),
    ).withColumns(
        {
            "n_rows": log.agg(F.count("*")).scalar(),
            "n_items": ratings.agg(F.count_distinct("item_id")).scalar(),
        }
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_items")
    return totals.select(
        "n_rows",
        (F.col("n_rows") - F.col("n_valid")).alias("n_invalid"),
        "n_ratings",
        "n_users",
        "n_items",
        F.try_divide("n_ratings", n_cells).alias("density"),
        "mean_rating",
        "n_co_ratings",
    )


def popularity_curve(ratings: DataFrame) -> DataFrame:
    """Return each item's totals, rank by user count, and cumulative share of all ratings."""
    order = [F.desc("count"), "item_id"]
    ranked = running_totals(
        item_totals(ratings), order, place=F.lit(1), held=F.col("count")
    )
    return ranked.select(
        "item_id",
        F.col("count").alias("n_users"),
        F.col("total").alias("rating_sum"),
        F.col("squares").alias("square_sum"),
        (F.col("total") / F.col("count")).alias("mean_rating"),
        F.col("place").alias("popularity_rank"),
        (F.col("held") / F.col("held_total")).alias("cumulative_share"),
    )


def history_limit_costs(ratings: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the ratings and co-ratings that would remain under each history length limit."""
    size = F.col("size")
    total_co_ratings = F.sum(pair_count(size))
    costs = []
    for limit in limits:
        capped_size = F.least(size, F.lit(limit))
        costs.append(
            F.struct(
                F.lit(limit).cast("bigint").alias("history_limit"),
                F.count_if(size > limit).alias("n_users_cut"),
                total(capped_size).alias("n_ratings"),
                total(pair_count(capped_size)).alias("n_co_ratings"),
                F.try_divide(F.sum(pair_count(capped_size)), total_co_ratings).alias(
                    "co_rating_share"
                ),
            )
        )
    sizes = group_sizes(ratings, "user_id", "size")
    return sizes.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))
