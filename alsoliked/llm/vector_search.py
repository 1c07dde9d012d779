"""Approximate nearest neighbor search by Euclidean distance, using multi-probe LSH.

The index is sharded by vector rather than by bucket, so large buckets do not cause skew. Each task
builds one shard's hash tables, probes them for a block of queries, computes exact distances to the
candidates and emits only the top k per query.

Inputs have an integer ``vec_id`` and an ``embedding``. A row is dropped if its id or vector is
null, or if the vector is all zeros, has a null or non-finite component, or does not have the most
common dimension. Duplicate ids keep the lexicographically smallest vector. Other columns are
ignored.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.llm.batches import Columns, column, map_cogroups
from alsoliked.llm.multiprobe import (
    HashFamily,
    HashSettings,
    HashTables,
    euclidean_distances,
    fit_hash_family,
)
from alsoliked.llm.sampling import hash_sample
from alsoliked.operators.groups import top_per_group
from alsoliked.sources.scratch import materialize
from alsoliked.validation import require_positive

# Size of a shard or query block, in numeric values. Each index entry adds a fixed overhead.
VALUES_PER_PART = 1 << 21
_VALUES_PER_ENTRY = 32

_MAX_TASKS = 100_000

_NEIGHBORS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def find_nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: HashSettings | None = None,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest vectors as ``query_id, rank, vec_id, score``.

    The score is the exact distance, and ties go to the smaller id. The vector with the query's own
    id is excluded. Queries with fewer than ``k`` candidates fall back to brute-force search.
    """
    settings = settings or HashSettings()
    search = _ShardedSearch(vectors, queries, k)
    family = fit_hash_family(search.sample(settings.sample_size), k, settings)

    approximate = materialize(search.run(search.queries, family))
    complete_ids = approximate.where(F.col("rank") == k).select("query_id")
    fallback_queries = search.queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    complete_results = approximate.join(complete_ids, "query_id", "left_semi")
    return complete_results.union(
        search.run(materialize(fallback_queries), family=None)
    )


def find_exact_nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Compute the ground truth for ``find_nearest_vectors`` by brute-force search."""
    search = _ShardedSearch(vectors, queries, k)
    return search.run(search.queries, family=None)


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of true neighbors that were found, or 1 if there are none."""
    hits = approximate.select("query_id", "vec_id", F.lit(1).alias("hit"))
    matched = exact.join(hits, ["query_id", "vec_id"], "left")
    return matched.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


class _ShardedSearch:
    """Holds the valid vectors and queries, and runs each query block against each shard."""

    def __init__(self, vectors: DataFrame, queries: DataFrame, k: int) -> None:
        require_positive(k=k)
        valid_vectors = materialize(_clean_vectors(vectors))
        dimension_counts = (
            valid_vectors.groupBy("dimension")
            .count()
            .orderBy(F.desc("count"), "dimension")
        )
        self._k, (self._dimension, self._n_vectors) = k, dimension_counts.first() or (
            1,
            0,
        )
        self.vectors = valid_vectors.where(F.col("dimension") == self._dimension)
        self.queries = materialize(
            _clean_vectors(queries).where(F.col("dimension") == self._dimension)
        )

    def sample(self, size: int) -> np.ndarray:
        """Sample at most ``size`` vectors, in pseudorandom order."""
        sampled = hash_sample(self.vectors, "vec_id", size, self._n_vectors)
        return _to_embedding_matrix(sampled.toArrow(), self._dimension)

    def run(self, queries: DataFrame, family: HashFamily | None) -> DataFrame:
        """Return each query's top k LSH candidates, or search all vectors if ``family`` is None."""
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = self._n_parts(queries.count())
        n_shards = max(
            self._n_parts(self._n_vectors), math.ceil(n_cores / max(n_blocks, 1))
        )

        def replicate_to_cells(
            rows: DataFrame,
            hash_col: str,
            n_parts: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            part_id = F.pmod(F.hash("vec_id"), F.lit(n_parts)).alias(hash_col)
            replica_id = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1))).alias(
                replica_col
            )
            replicated = rows.select(part_id, replica_id, "vec_id", "embedding").where(
                F.lit(n_blocks > 0)
            )
            keyed = replicated.withColumn(
                "cell", F.col("block") * n_shards + F.col("shard")
            )
            return keyed.repartitionById(
                min(n_shards * max(n_blocks, 1), _MAX_TASKS), "cell"
            )

        shard_top_k = map_cogroups(
            replicate_to_cells(self.vectors, "shard", n_shards, "block", n_blocks),
            replicate_to_cells(queries, "block", n_blocks, "shard", n_shards),
            ["cell"],
            partial(_search_shard, dimension=self._dimension, k=self._k, family=family),
            _NEIGHBORS_SCHEMA,
        )
        ranked = top_per_group(shard_top_k, "query_id", ["score", "vec_id"], self._k)
        return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", "score")

    def _n_parts(self, n_rows: int) -> int:
        return math.ceil(
            n_rows * (self._dimension + _VALUES_PER_ENTRY) / VALUES_PER_PART
        )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return x.isNotNull() & (F.abs(x) < float("inf"))

    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return (
        rows.where(F.col("vec_id").isNotNull() & is_valid_vector)
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimension", F.size("embedding"))
    )


def _to_embedding_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    return (
        column(rows, "embedding")
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, dimension)
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, dimension: int, k: int, family: HashFamily | None
) -> Columns:
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard, dimension)
    tables = HashTables(vectors, family) if family else None
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for query_id, query in zip(
        block["vec_id"].to_numpy(), _to_embedding_matrix(block, dimension), strict=True
    ):
        candidates = tables.candidates(query) if tables else np.arange(len(ids))
        candidates = candidates[ids[candidates] != query_id]
        distances = euclidean_distances(query, vectors, candidates)
        if len(candidates) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            candidates = candidates[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort((ids[candidates], distances))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], distances[top_k])
        )
    return [np.concatenate(chunks) for chunks in zip(*results, strict=True)]
