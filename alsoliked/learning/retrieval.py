"""Exact top-n retrieval from a factor model, without scoring every user-item pair.

Items are bucketed by descending vector norm, and the first bucket is searched for every user. A dot
product is bounded by the product of the two norms, so the n-th score in that bucket determines
which later buckets could hold a better item, and only those are searched (Teflioudi, Gemulla and
Mykytiuk, "LEMP", 2015). Norms correlate with popularity, so most of the long tail is never scored.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.vectors import length
from alsoliked.learning.factors import Factors
from alsoliked.operators.groups import (
    lookup_join,
    running_totals,
    shuffle_partitions,
    top_per_group,
)
from alsoliked.operators.prepare import PAIR
from alsoliked.sources.scratch import materialize

# One UDF call scores about USERS_PER_BATCH x ITEMS_PER_BUCKET pairs, or 32 MB.
ITEMS_PER_BUCKET = 1024
USERS_PER_BATCH = 4096

# Norms are quantized in steps of 10%; the level count bounds the size of the collected bucket summary.
_NORM_STEP = 1.1
_N_LEVELS = 100


def get_top_unseen_items(factors: Factors, history: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` items not in their history, with ``rank`` and ``score``."""
    with_norms = factors.items.withColumn("length", length("factors"))
    ranked = running_totals(
        with_norms, [F.desc("length"), "item_id"], position=F.lit(1)
    )
    bucket = F.expr(f"(position - 1) div {ITEMS_PER_BUCKET}").alias("shelf")
    items = materialize(ranked.select("item_id", "factors", "length", bucket))
    by_bucket = lookup_join(history.select(*PAIR), items, "item_id").groupBy(
        "user_id", "shelf"
    )
    seen = materialize(by_bucket.agg(F.collect_list("item_id").alias("seen")))

    n_batches = max(1, math.ceil(factors.users.count() / USERS_PER_BATCH))
    users = factors.users.withColumn(
        "party", F.pmod(F.xxhash64("user_id"), F.lit(n_batches))
    )
    initial_queries = materialize(users.withColumn("shelf", F.lit(0).cast("bigint")))
    initial_candidates = materialize(_search_buckets(initial_queries, items, seen, n))

    threshold = F.when(F.count("*") >= n, F.min("score")).alias("to_beat")
    users = users.join(
        initial_candidates.groupBy("user_id").agg(threshold), "user_id", "left"
    )
    pending = users.withColumn("last_shelf", _last_candidate_bucket(items)).where(
        "last_shelf > 0"
    )
    queries = materialize(pending).withColumn(
        "shelf", F.explode(F.sequence(F.lit(1), "last_shelf"))
    )
    candidates = initial_candidates.union(_search_buckets(queries, items, seen, n))
    top_items = top_per_group(candidates, "user_id", [F.desc("score"), "item_id"], n)
    return top_items.select(*PAIR, "rank", "score")


def _last_candidate_bucket(items: DataFrame) -> Column:
    """Return the last bucket in which a user's ``factors`` could score above ``to_beat``."""
    max_norm, max_bucket = items.agg(F.max("length"), F.max("shelf")).first()

    def quantize_norm(item_norm: Column) -> Column:
        steps = F.floor(
            F.log(_NORM_STEP, F.try_divide(F.lit(max_norm or 0.0), item_norm))
        )
        return F.greatest(F.least(steps, F.lit(_N_LEVELS)), F.lit(0)).cast("int")

    level_ends = dict(
        items.groupBy(quantize_norm(F.col("length"))).agg(F.max("shelf")).collect()
    )
    last_buckets = np.maximum.accumulate(
        [level_ends.get(level, 0) for level in range(_N_LEVELS + 1)]
    )
    user_norm = length("factors")
    return (
        F.when(F.col("to_beat").isNull(), F.lit(max_bucket or 0))
        .when(user_norm == 0, 0)
        .otherwise(F.lit(last_buckets)[quantize_norm(F.col("to_beat") / user_norm)])
        .cast("bigint")
    )


def _search_buckets(
    queries: DataFrame, items: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen items for each user-bucket query, scoring users in batches.

    If a query has a ``to_beat`` threshold, lower-scoring items are dropped before the shuffle.
    """
    threshold_cols = [name for name in queries.columns if name == "to_beat"]

    def search_bucket(users: pa.Table, buckets: pa.Table) -> pa.Table:
        def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
            return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)

        entries = pc.list_flatten(buckets["entries"])
        item_ids = pc.struct_field(entries, "item_id")
        scores = (
            to_matrix(users["factors"])
            @ to_matrix(pc.struct_field(entries, "factors")).T
        )
        seen_columns = pc.index_in(
            pc.list_flatten(users["seen"]), item_ids.combine_chunks()
        )
        scores[
            pc.list_parent_indices(users["seen"]).to_numpy(), seen_columns.to_numpy()
        ] = -np.inf
        if threshold_cols:
            scores[scores < users["to_beat"].fill_null(-np.inf).to_numpy()[:, None]] = (
                -np.inf
            )

        k = min(n, len(item_ids))
        top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
        rows, positions = np.nonzero(
            np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
        )
        columns = top_idx[rows, positions]
        results = (
            users["user_id"].take(rows),
            item_ids.take(columns),
            scores[rows, columns],
        )
        return pa.table(results, names=["user_id", "item_id", "score"])

    group_keys = ["shelf", "party"]
    n_partitions = shuffle_partitions(queries.sparkSession)
    entries = F.sort_array(F.collect_list(F.struct("item_id", "factors"))).alias(
        "entries"
    )
    groups = (
        queries.select(*group_keys).distinct().repartition(n_partitions, *group_keys)
    )
    buckets = lookup_join(groups, items.groupBy("shelf").agg(entries), "shelf")
    user_queries = queries.select("user_id", "factors", *threshold_cols, *group_keys)
    user_queries = user_queries.join(seen, ["user_id", "shelf"], "left")
    # Both sides derive from the queries; re-alias the columns to avoid an ambiguous self-join.
    left, right = (
        side.repartition(n_partitions, *group_keys)
        .toDF(*side.columns)
        .groupBy(*group_keys)
        for side in (user_queries, buckets)
    )
    user_type = dict(queries.dtypes)["user_id"]
    item_type = dict(items.dtypes)["item_id"]
    schema = f"user_id {user_type}, item_id {item_type}, score double"
    return left.cogroup(right).applyInArrow(search_bucket, schema)
