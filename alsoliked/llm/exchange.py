"""Distributed exchange clustering of a bigram table (Kneser and Ney, 1993).

In each round, Spark counts how often every unit precedes and follows each class. The size of these
counts is independent of the corpus. Units are then reassigned one at a time to the class that
maximizes the likelihood of the class bigram model. As in Uszkoreit and Brants (2008), the classes
of a unit's neighbors are refreshed only between rounds.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from alsoliked.llm.batches import (
    Columns,
    map_partitions,
    map_slices,
    decode_binary_column,
)
from alsoliked.sources.scratch import materialize

# The unit marking the start and end of a text. It is the only member of the class with the same id.
BOUNDARY = 0

# The table has at most one row per pair of units, so a fixed number of tasks suits any corpus.
_N_TASKS = 8
_MIN_GAIN_PER_TOKEN = 1e-3


@dataclass(frozen=True)
class Clustering:
    """Class assignments. ``contexts[unit]`` counts how often each class follows and precedes a unit."""

    classes: np.ndarray
    contexts: np.ndarray

    def class_contexts(self) -> np.ndarray:
        """Sum the context counts by class. ``[:, 0]`` holds the class bigram counts."""
        totals = np.zeros((self.contexts.shape[2], *self.contexts.shape[1:]))
        np.add.at(totals, self.classes, self.contexts)
        return totals

    def mutual_information(self) -> float:
        """Return adjacent classes' mutual information in nats: the per-token gain over a unigram model."""
        counts = self.class_contexts()[:, 0]
        marginal_terms = (
            _x_log_x(counts.sum(axis=0)).sum() + _x_log_x(counts.sum(axis=1)).sum()
        )
        return (_x_log_x(counts).sum() - marginal_terms + _x_log_x(counts.sum())) / max(
            counts.sum(), 1
        )


def cluster_units(
    bigrams: DataFrame, n_units: int, n_classes: int, max_rounds: int
) -> Clustering:
    """Cluster units numbered by descending frequency, given rows of ``left, right, count``."""

    def serialize_batch(batch: pa.RecordBatch) -> Columns:
        return [[np.column_stack(batch.columns).astype(np.int64).tobytes()]]

    table = materialize(
        map_slices(
            bigrams.select("left", "right", "count"), serialize_batch, "rows binary"
        )
    )

    def build_clustering(classes: np.ndarray) -> Clustering:
        return Clustering(
            classes, _count_class_contexts(table.coalesce(_N_TASKS), classes, n_classes)
        )

    best = build_clustering(
        np.append(BOUNDARY, 1 + np.arange(n_units - 1) % (n_classes - 1))
    )
    stride = 1
    for round_number in range(max_rounds):
        candidate = build_clustering(
            run_exchange_pass(best, range(1 + round_number % stride, n_units, stride))
        )
        gain = candidate.mutual_information() - best.mutual_information()
        if gain > 0:
            best = candidate
        else:
            # The reassignments interfered with each other, so update fewer units per round.
            stride *= 2
        if abs(gain) < _MIN_GAIN_PER_TOKEN:
            break
    return best


def run_exchange_pass(clustering: Clustering, active_units: range) -> np.ndarray:
    """Greedily reassign each active unit to maximize the likelihood, and return the new classes."""
    classes = clustering.classes.copy()
    totals = clustering.class_contexts()
    totals = totals.reshape(len(totals), -1)
    sizes = totals.sum(axis=1)
    for unit in active_units:
        context = clustering.contexts[unit].ravel()
        size = context.sum()
        totals[classes[unit]] -= context
        sizes[classes[unit]] -= size
        gains = (_x_log_x(totals + context) - _x_log_x(totals)).sum(axis=1)
        classes[unit] = (
            1 + (gains - _x_log_x(sizes + size) + _x_log_x(sizes))[1:].argmax()
        )
        totals[classes[unit]] += context
        sizes[classes[unit]] += size
    return classes


def _count_class_contexts(
    table: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    shape = (len(classes), 2, n_classes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        contexts = np.zeros(np.prod(shape), dtype=np.int64)
        for batch in batches:
            left, right, counts = (
                decode_binary_column(batch["rows"], np.int64).reshape(-1, 3).T
            )
            np.add.at(contexts, 2 * left * n_classes + classes[right], counts)
            np.add.at(contexts, (2 * right + 1) * n_classes + classes[left], counts)
        yield [[contexts.tobytes()]]

    partial_counts = map_partitions(
        table, count_partition, "contexts binary"
    ).toArrow()["contexts"]
    return (
        decode_binary_column(partial_counts, np.int64)
        .reshape(-1, *shape)
        .sum(axis=0)
        .astype(float)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
