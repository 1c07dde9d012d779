"""Latent user and item factors, learned by alternating least squares (ALS).

Explicit ratings follow Zhou et al. (2008) and implicit feedback Hu, Koren and Volinsky (2008). In
both, the regularization of a vector scales with its number of ratings.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.vectors import length
from alsoliked.joins import with_join_hint
from alsoliked.learning.factor_blocks import (
    MESSAGE_SCHEMA,
    STUB,
    NormalEquations,
    RatingBlock,
    pack_block,
)
from alsoliked.operators.groups import group_sizes, lookup_join
from alsoliked.operators.prepare import PAIR
from alsoliked.operators.sampling import DEFAULT_SEED
from alsoliked.sources.scratch import RollingTable, materialize, release_shuffles
from alsoliked.sources.store import Snapshot, Transaction
from alsoliked.validation import require_positive
from alsoliked.workers import ship_package

# Skew threshold: ids with more ratings build their equations from partial sums, with equal results.
PART_SIZE = 25_000

# Approximate cap on the values a block receives. It gets fewer when its ratings share vectors.
VALUES_PER_BLOCK = 24_000_000

# Minimum number of ratings that justifies the overhead of a task.
MIN_RATINGS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. If ``confidence`` is set, ratings are implicit feedback weighted by it."""

    rank: int
    iterations: int
    regularization: float
    confidence: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive(rank=self.rank, iterations=self.iterations)
        if not self.regularization > 0:
            raise ValueError(
                f"regularization must be positive, got {self.regularization!r}"
            )


@dataclass(frozen=True)
class Factors:
    """Tables of ``user_id, factors`` and ``item_id, factors``."""

    users: DataFrame
    items: DataFrame

    def save(self, tables: Transaction) -> None:
        """Write both tables to a store."""
        tables.replace("user_factors", self.users)
        tables.replace("item_factors", self.items)

    @classmethod
    def load(cls, tables: Snapshot) -> "Factors":
        """Read the factor tables written by ``save``."""
        return cls(tables.read("user_factors"), tables.read("item_factors"))


def fit_factors(ratings: DataFrame, settings: FactorSettings) -> Factors:
    """Factorize the rating matrix. Ids may have any type and cardinality.

    Factors are initialized from a hash of the ids, and every step solves each id's equations
    exactly, so the result is independent of partitioning and cluster size.
    """
    ratings = ratings.select(*PAIR, F.col("rating").cast("double")).dropna(subset=PAIR)
    n_blocks = _block_count(ratings, settings.rank)
    if n_blocks == 0:
        return Factors(
            *(_init_random_factors(ratings.select(key), key, settings) for key in PAIR)
        )
    ship_package(ratings.sparkSession)
    ratings = _flag_skewed_keys(ratings)
    by_user, by_item = (
        _BlockedRatings(ratings, *keys, n_blocks, settings)
        for keys in (PAIR, PAIR[::-1])
    )
    try:
        checkpoint, user_messages = RollingTable(), by_user.start(settings)
        for _ in range(settings.iterations):
            item_factors = checkpoint.store(by_item.solve(user_messages))
            user_messages = by_user.answer(by_item.send(item_factors))
            if n_blocks > 1:
                release_shuffles(ratings.sparkSession)
        return Factors(
            materialize(by_user.solve(by_item.send(item_factors))), item_factors
        )
    finally:
        for side in (by_user, by_item):
            side.blocks.unpersist()


def add_popularity_prior(
    factors: Factors, preferences: DataFrame, weight: float
) -> Factors:
    """Append a dimension that adds ``weight`` times an item's share of all users to its scores.

    A few ratings say little about a user's preferences, so this prior biases recommendations for
    such users towards popular items.
    """
    n_users, mean_norm = factors.users.agg(
        F.count("*"), F.avg(length("factors"))
    ).first()
    # Match the scale of the other dimensions to keep norm-based pruning bounds tight.
    scale = mean_norm or 1.0
    prior = F.col("size") * (weight / scale / max(n_users, 1))
    items = factors.items.join(group_sizes(preferences, "item_id", "size"), "item_id")
    return Factors(
        factors.users.withColumn("factors", F.array_append("factors", scale)),
        items.select("item_id", F.array_append("factors", prior).alias("factors")),
    )


def _init_random_factors(
    ids: DataFrame, key: str, settings: FactorSettings
) -> DataFrame:
    """Assign each id a hash-based random vector of roughly unit length."""
    scale = (3 / settings.rank) ** 0.5 / 2**63
    hashes = (
        F.xxhash64(key, F.lit(settings.seed), F.lit(dim))
        for dim in range(settings.rank)
    )
    vector = F.array(*(hash_col * scale for hash_col in hashes))
    return ids.withColumn("factors", vector)


def _flag_skewed_keys(ratings: DataFrame) -> DataFrame:
    """Add ``large_<key>`` for both keys: 1 if the id has over ``PART_SIZE`` ratings, else null."""
    flagged = ratings
    for key in PAIR:
        sizes = group_sizes(ratings, key, "size").where(F.col("size") > PART_SIZE)
        skewed_keys = materialize(sizes.selectExpr(key, f"1Y AS large_{key}"))
        flagged = lookup_join(
            flagged, with_join_hint(skewed_keys, skewed_keys.count()), key, "left"
        )
    return flagged


def _block_count(ratings: DataFrame, rank: int) -> int:
    """Return the fewest blocks that fit in memory and use all cores, to limit vector replication."""
    n_ratings = ratings.count()
    n_cores = ratings.sparkSession.sparkContext.defaultParallelism
    n_blocks_rounded = n_cores * math.ceil(
        n_ratings * rank / VALUES_PER_BLOCK / n_cores
    )
    return min(n_blocks_rounded, math.ceil(n_ratings / MIN_RATINGS_PER_BLOCK))


class _BlockedRatings:
    """Ratings cached in user or item blocks. Only factor data is shuffled between the sides."""

    def __init__(
        self,
        ratings: DataFrame,
        key: str,
        other_key: str,
        n_blocks: int,
        settings: FactorSettings,
    ):
        self._key = key
        self._id_type = dict(ratings.dtypes)[key]
        self._n_blocks = n_blocks
        # A system is the size of (rank + 3) / 2 vectors, and about half of all vectors are sent anyway.
        max_vectors = min(settings.rank + 3, PART_SIZE // n_blocks)
        self._equations = NormalEquations(
            settings.rank, settings.regularization, settings.confidence, max_vectors
        )
        kind = F.expr(f"nvl(large_{other_key}, 0Y) - nvl(large_{key}, 0Y)")
        entries = ratings.select(
            self._block(key), key, self._block(other_key), other_key, "rating", kind
        ).toDF("block", "id", "other_block", "other_id", "rating", "kind")
        is_stub = F.col("kind") == STUB
        stubs = entries.where(is_stub).dropDuplicates(["id", "other_block"])
        entries = self._dealt(entries.where(~is_stub).unionByName(stubs))
        schema = f"block int, ids array<{self._id_type}>, cells binary"
        self.blocks = self._dealt(
            entries.groupBy("block").applyInArrow(pack_block, schema)
        ).persist()
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        self.blocks.count()

    def start(self, settings: FactorSettings) -> DataFrame:
        """Build the initial messages from random factors generated in each block's partition."""
        ids = self.blocks.select("block", F.explode_outer("ids").alias(self._key))
        return self._parcels(_init_random_factors(ids, self._key, settings))

    def send(self, vectors: DataFrame) -> DataFrame:
        """Build messages for the other side. ``vectors`` must have one row per id of this side."""
        return self._parcels(
            self._dealt(vectors.withColumn("block", self._block(self._key)))
        )

    def solve(self, messages: DataFrame) -> DataFrame:
        """Solve for this side's least-squares factors, given the other side's messages."""
        key = self._key

        def solve_block(block: RatingBlock, rows: pa.Table) -> pa.Table:
            vectors = block.best_response(rows)
            offsets = np.arange(len(vectors) + 1) * vectors.shape[1]
            factors = pa.ListArray.from_arrays(offsets, vectors.ravel())
            return pa.table({key: block.ids, "factors": factors})

        schema = f"{key} {self._id_type}, factors array<double>"
        return self._apply(self._dealt(messages), solve_block, schema)

    def answer(self, messages: DataFrame) -> DataFrame:
        """Combine ``solve`` and ``send`` in a single task."""
        n_blocks = self._n_blocks

        def solve_and_send(block: RatingBlock, rows: pa.Table) -> pa.Table:
            return block.parcels(block.best_response(rows), n_blocks)

        return self._apply(self._dealt(messages), solve_and_send, MESSAGE_SCHEMA)

    def _parcels(self, vectors: DataFrame) -> DataFrame:
        key, n_blocks = self._key, self._n_blocks

        def build_messages(block: RatingBlock, rows: pa.Table) -> pa.Table:
            matrix = pc.list_flatten(rows.sort_by(key)["factors"]).to_numpy()
            return block.parcels(matrix.reshape(len(rows), -1), n_blocks)

        return self._apply(vectors, build_messages, MESSAGE_SCHEMA)

    def _apply(self, rows: DataFrame, func: Callable, schema: str) -> DataFrame:
        equations = self._equations

        def process_block(packed: pa.Table, received: pa.Table) -> pa.Table:
            return func(RatingBlock(packed, equations), received)

        # The rows may derive from the blocks; re-alias the columns to avoid an ambiguous self-join.
        blocks = self.blocks.toDF(*self.blocks.columns).groupBy("block")
        return blocks.cogroup(rows.groupBy("block")).applyInArrow(process_block, schema)

    def _block(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._n_blocks)).cast("int")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._n_blocks, "block")
