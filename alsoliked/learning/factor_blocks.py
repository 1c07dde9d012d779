"""Per-task computation for one block of users or items in an alternating least squares step.

A block sends one *message* to every block of the other side. The message contains each required
vector once, however many ratings in the destination refer to it. For an id with many ratings in the
source block, it contains their pre-aggregated normal equations instead. Both blocks store the
ratings they share, so they agree on a message's contents and order without exchanging ids.

The ratings of a skewed id would make its block too large. They are stored only on the other side,
and the id's own block has one stub row for each block that holds some of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from alsoliked.functions.runs import run_start_mask, find_runs

MESSAGE_SCHEMA = "block int, source int, vectors binary, systems binary, gram binary"

# Row kinds in a block: a stub, a rating stored on both sides, and a rating stored only on this side.
STUB, ON_BOTH_SIDES, ONLY_HERE = -1, 0, 1

# Approximate number of ratings per batch when building normal equations.
_RATINGS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class NormalEquations:
    """Builds linear systems from ratings.

    An id with more than ``max_vectors`` ratings in one block is sent a pre-aggregated system.
    """

    rank: int
    regularization: float
    confidence: float | None
    max_vectors: int

    @property
    def sent_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Indices to send: the symmetric matrix's lower triangle and the right-hand side row."""
        return np.tril_indices(self.rank + 1, m=self.rank)

    def systems(
        self, keys, ratings, vector_idx, vectors
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of distinct keys with their normal equations. ``keys`` must be sorted."""
        weights, targets = np.ones(len(ratings)), ratings
        if self.confidence is not None:
            weights = self.confidence * np.abs(ratings)
            targets = np.where(ratings > 0, 1 + weights, 0.0)
        starts, sizes = find_runs(run_start_mask(keys))
        for size in np.unique(sizes):
            run_starts = starts[sizes == size]
            batch_size = _RATINGS_PER_BATCH // max(size, self.rank) + 1
            for offset in range(0, len(run_starts), batch_size):
                idx = run_starts[offset : offset + batch_size, None] + np.arange(size)
                factors = vectors[vector_idx[idx]]
                augmented = np.concatenate(
                    [factors * weights[idx, None], targets[idx, None]], axis=2
                )
                systems = augmented.mT @ factors
                systems[:, : self.rank] += (
                    size * self.regularization * np.eye(self.rank)
                )
                yield keys[idx[:, 0]], systems


def pack_block(ratings: pa.Table) -> pa.Table:
    """Serialize a block's ``block, id, other_block, other_id, rating, kind`` rows into one row."""

    def dense_rank(values) -> np.ndarray:
        return pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int32) - 1

    other_blocks = ratings["other_block"].to_numpy().astype(np.int64)
    entries = ratings.select(["other_block", "rating", "kind"])
    entries = entries.append_column("own", [dense_rank(ratings["id"])]).append_column(
        "other",
        [dense_rank(pa.array(other_blocks << 32 | dense_rank(ratings["other_id"])))],
    )
    sink = pa.BufferOutputStream()
    pq.write_table(
        entries.sort_by([("own", "ascending"), ("other", "ascending")]),
        sink,
        compression="zstd",
        use_dictionary=["other_block", "rating", "kind"],
        use_byte_stream_split=["own", "other"],
    )
    ids = pc.unique(ratings["id"]).sort()
    ids = pa.ListArray.from_arrays([0, len(ids)], ids)
    packed = [sink.getvalue().to_pybytes()]
    return pa.table({"block": ratings["block"][:1], "ids": ids, "cells": packed})


class RatingBlock:
    """A deserialized ``pack_block`` row. Its factor matrix rows follow the order of ``ids``."""

    def __init__(self, packed: pa.Table, equations: NormalEquations):
        parquet_file = pq.ParquetFile(pa.BufferReader(packed["cells"][0].as_buffer()))
        columns = (column.to_numpy() for column in parquet_file.read(use_threads=False))
        self._other_block, self._rating, self._kind, self._own, self._other = columns
        self._number = packed["block"][0].as_py()
        self._equations = equations
        self.ids = packed["ids"][0].values

    def parcels(self, vectors: np.ndarray, n_blocks: int) -> pa.Table:
        """Build one message for each block of the other side from this block's ``vectors``."""
        rows, columns = self._equations.sent_cells
        is_aggregated = self._is_frequent(self._other) | (self._kind == ONLY_HERE)
        agg_idx = np.flatnonzero(is_aggregated)
        agg_idx = agg_idx[np.argsort(self._other[agg_idx], kind="stable")]
        starts = agg_idx[run_start_mask(self._other[agg_idx])]
        agg_keys = self._other[starts]
        sums = np.empty((len(starts), len(rows)))
        observed = self._other[agg_idx], self._rating[agg_idx], self._own[agg_idx]
        for keys, systems in self._equations.systems(*observed, vectors):
            sums[np.searchsorted(agg_keys, keys)] = systems[:, rows, columns]

        dst_blocks = self._other_block[~is_aggregated]
        vector_idx = self._own[~is_aggregated]
        distinct_idx = np.flatnonzero(
            run_start_mask(vector_idx) | run_start_mask(dst_blocks)
        )
        distinct_idx = distinct_idx[np.argsort(dst_blocks[distinct_idx], kind="stable")]

        def split_by_block(values: np.ndarray, blocks: np.ndarray) -> list[np.ndarray]:
            return np.split(values, np.searchsorted(blocks, np.arange(1, n_blocks)))

        idx_by_block = split_by_block(
            vector_idx[distinct_idx], dst_blocks[distinct_idx]
        )
        return pa.table(
            {
                "block": np.arange(n_blocks, dtype=np.int32),
                "source": np.full(n_blocks, self._number, np.int32),
                "vectors": pa.chunked_array(
                    [vectors[idx].tobytes()] for idx in idx_by_block
                ),
                "systems": [
                    part.tobytes()
                    for part in split_by_block(sums, self._other_block[starts])
                ],
                "gram": [(vectors.T @ vectors).tobytes()] * n_blocks,
            }
        )

    def best_response(self, messages: pa.Table) -> np.ndarray:
        """Solve for this block's least-squares factors, given the other side's messages."""
        rank = self._equations.rank
        order = np.argsort(messages["source"].to_numpy())

        def decode_column(name: str, *shape: int) -> np.ndarray:
            parts = [np.frombuffer(messages[name][row].as_buffer()) for row in order]
            return np.concatenate(parts).reshape(-1, *shape)

        # Implicit feedback treats unrated entries as zeros, adding the same Gram matrix for all ids.
        is_implicit = self._equations.confidence is not None
        gram = decode_column("gram", rank, rank).sum(axis=0) if is_implicit else 0.0

        def solve(systems: np.ndarray) -> np.ndarray:
            return np.linalg.solve(systems[:, :rank] + gram, systems[:, rank, :, None])[
                ..., 0
            ]

        group_ids = np.cumsum(
            run_start_mask(self._own) | run_start_mask(self._other_block)
        )
        is_aggregated = self._is_frequent(group_ids) | (self._kind == STUB)
        starts = np.flatnonzero(is_aggregated)[run_start_mask(group_ids[is_aggregated])]
        starts = starts[np.argsort(self._other_block[starts], kind="stable")]
        agg_keys, sum_idx = np.unique(self._own[starts], return_inverse=True)
        rows, columns = self._equations.sent_cells
        sums = np.zeros((len(agg_keys), rank + 1, rank))
        np.add.at(
            sums, (sum_idx[:, None], rows, columns), decode_column("systems", len(rows))
        )
        sums[:, :rank] += np.tril(sums[:, :rank], -1).mT

        has_vector = ~is_aggregated
        vector_idx = (
            np.cumsum(np.bincount(self._other[has_vector]) > 0)[self._other[has_vector]]
            - 1
        )
        observed = self._own[has_vector], self._rating[has_vector], vector_idx
        has_partial_sum = np.bincount(agg_keys, minlength=len(self.ids)) > 0
        vectors = np.empty((len(self.ids), rank))
        for keys, systems in self._equations.systems(
            *observed, decode_column("vectors", rank)
        ):
            needs_merge = has_partial_sum[keys]
            sums[np.searchsorted(agg_keys, keys[needs_merge])] += systems[needs_merge]
            vectors[keys[~needs_merge]] = solve(systems[~needs_merge])
        vectors[agg_keys] = solve(sums)
        return vectors

    def _is_frequent(self, keys: np.ndarray) -> np.ndarray:
        """Flag ratings stored on both sides whose key has more than ``max_vectors`` of them."""
        is_shared = self._kind == ON_BOTH_SIDES
        return is_shared & (
            np.bincount(keys, is_shared)[keys] > self._equations.max_vectors
        )
