"""Skew-tolerant joins, aggregations and window operations."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

Keys = str | Sequence[str]


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_sizes(df: DataFrame, keys: Keys, count_col: str) -> DataFrame:
    """Return the row count per key in ``count_col``."""
    return df.groupBy(*_normalize_keys(keys)).agg(F.expr(f"count(*) AS {count_col}"))


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed
    partitions. It skips that optimization when the join shares its partitioning with an upstream
    or downstream aggregation, which is the usual case here. Adding the hash of the keys to the
    join condition gives the join its own partitioning. The hash is not stored as a column, since
    that would increase the size of every shuffled row.
    """
    keys, dtypes = _normalize_keys(keys), dict(df.dtypes)
    key_aliases = {key: f"_listed_{key}" for key in keys}

    def hash_keys(prefix: str) -> str:
        return f"hash({', '.join(f'try_cast({prefix}{key} AS {dtypes[key]})' for key in keys)})"

    key_pairs = [*key_aliases.items(), (hash_keys(""), hash_keys("_listed_"))]
    condition = F.expr(" AND ".join(f"{left} = {right}" for left, right in key_pairs))
    joined = df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how)
    value_cols = (
        name for name in joined.columns if name not in (*keys, *key_aliases.values())
    )
    return joined.select(
        *keys, *(f"`{name.replace('`', '``')}`" for name in value_cols)
    )


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Keys) -> DataFrame:
    """Return rows whose key is in ``keys_df``, which may contain nulls and duplicates."""
    distinct_keys = keys_df.select(*_normalize_keys(keys)).distinct()
    return lookup_join(df, distinct_keys, keys, "left_semi").select(*df.columns)


def materialize_semi_join(df: DataFrame, keys_df: DataFrame, keys: Keys) -> DataFrame:
    """Materialize a ``semi_join``, broadcasting a small key set to avoid shuffling ``df``."""
    distinct_keys = materialize(keys_df.select(*_normalize_keys(keys)).distinct())
    return materialize(
        lookup_join(
            df, with_join_hint(distinct_keys, distinct_keys.count()), keys, "left_semi"
        )
    )


def anti_join(df: DataFrame, keys_df: DataFrame, keys: Keys) -> DataFrame:
    """Return rows whose key is not in ``keys_df``, which may contain nulls and duplicates."""
    distinct_keys = keys_df.select(*_normalize_keys(keys)).distinct()
    return lookup_join(df, distinct_keys, keys, "left_anti").select(*df.columns)


def top_per_group(
    df: DataFrame,
    keys: Keys,
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in ``rank_col``.

    The last entry of ``order_by`` must name a column that is unique within a group. Up to its
    window group limit threshold, Spark limits every group to ``n`` rows per task before the
    shuffle. For larger ``n``, the groups are salted and each salt bucket is limited first.
    """
    require_positive(n=n)
    keys = _normalize_keys(keys)
    spark = df.sparkSession

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")

    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = take_top_n(
            df,
            *keys,
            F.pmod(F.xxhash64(order_by[-1]), F.lit(shuffle_partitions(spark))),
        )
    return take_top_n(df, *keys).withColumn(rank_col, F.expr(f"bigint({rank_col})"))


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    within: str | None = None,
    **values: Column,
) -> DataFrame:
    """Add the running sum of each value as ``<name>`` and its final sum as ``<name>_total``.

    Sums follow ``order_by`` over the whole table, or restart for every key of ``within``. The rows
    are range-partitioned, so only one subtotal per range has to move to a single partition.
    """
    group_key = F.lit(0) if within is None else F.col(within)
    partitioned = materialize(
        df.withColumn("_group", group_key)
        .repartitionByRange("_group", *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sums = {
        name: F.col(name) + F.sum(value).over(running_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(sums)
        .drop("_group", "_range")
    )


def dense_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Assign consecutive zero-based indices to the distinct ``key`` values in ascending order."""
    numbered = running_totals(df.select(key).distinct(), [key], position=F.lit(1))
    return numbered.select(key, (F.col("position") - 1).alias(index_col))
