"""Neighbor weights learned by ridge regression, so correlated neighbors are not double-counted."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.numeric import zero_if_negligible
from alsoliked.operators.groups import group_sizes, semi_join, lookup_join
from alsoliked.operators.pairs import CoRatings
from alsoliked.operators.similarity import EDGE, nearest_neighbors
from alsoliked.sources.scratch import materialize


def fit_neighbor_weights(
    preferences: DataFrame, n_neighbors: int = 10, penalty: float = 10.0
) -> DataFrame:
    """Regress each item's binary user vector on those of its top co-occurring neighbors.

    The normal equations consist only of co-occurrence counts. Spark aggregates those counts,
    leaving one linear system with ``n_neighbors`` unknowns per item.
    """
    if penalty <= 0:
        raise ValueError(f"the penalty must be positive, got {penalty!r}")
    neighbors = materialize(nearest_neighbors(preferences, "cooccurrence", n_neighbors))
    gram_rows = neighbors.select("item_id", "neighbor_id", "rank", "support")
    gram_cols = neighbors.select("item_id", "neighbor_id", "rank").toDF(
        "item_id", "item_b", "column"
    )
    entries = gram_rows.toDF("item_id", "item_a", "row", "target").join(
        gram_cols, "item_id"
    )

    neighbor_ids = neighbors.selectExpr("neighbor_id AS item_id")
    regressors = materialize(semi_join(preferences, neighbor_ids, "item_id"))
    item_counts = group_sizes(regressors, "item_id", "support").toDF(
        "item_a", "support"
    )
    diagonal = lookup_join(entries.where("item_a = item_b"), item_counts, "item_a")
    above_diagonal = CoRatings(regressors, totals=()).attach(
        entries.where("item_a < item_b")
    )
    systems = (
        diagonal.union(above_diagonal.select(*diagonal.columns))
        .groupBy("item_id")
        .agg(
            F.collect_list(F.struct("row", "column", "support", "target")).alias(
                "cells"
            )
        )
    )
    solutions = _solve_symmetric_systems(F.col("cells"), n_neighbors, penalty)
    weights = systems.select(
        "item_id", F.posexplode_outer(solutions).alias("position", "weight")
    )
    ranked = weights.withColumn("rank", F.col("position") + 1).join(
        neighbors, ["item_id", "rank"]
    )
    return ranked.select(*EDGE, zero_if_negligible(F.col("weight")).alias("weight"))


def _solve_symmetric_systems(entries: Column, size: int, penalty: float) -> Column:
    """Solve a batch of symmetric systems, each given by the non-zero entries of one triangle."""

    @F.arrow_udf("array<double>")
    def solve(systems: pa.Array) -> pa.Array:
        system_idx = pc.list_parent_indices(systems).to_numpy()
        row, column, support, target = (
            field.to_numpy() for field in systems.flatten().flatten()
        )
        gram = np.zeros((len(systems), size, size))
        gram[system_idx, row - 1, column - 1] = gram[
            system_idx, column - 1, row - 1
        ] = support
        targets = np.zeros((len(systems), size, 1))
        targets[system_idx, row - 1, 0] = target
        weights = np.linalg.solve(gram + penalty * np.eye(size), targets)
        return pa.ListArray.from_arrays(
            np.arange(len(systems) + 1) * size, weights.ravel()
        )

    return solve(entries)
