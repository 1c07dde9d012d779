"""Multi-probe LSH with p-stable projections (Datar et al., 2004; Lv et al., 2007).

Each table quantizes several Gaussian projections into slots; a bucket is one slot per projection.
A neighbor outside the query's bucket most likely crossed the slot boundaries nearest to the query,
so those adjacent buckets are probed next, ordered by squared distance to the boundaries.
"""

import heapq
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from alsoliked.llm.ragged import concat_ranges
from alsoliked.validation import require_positive

# Keep batches small enough to fit in the CPU cache.
_VECTORS_PER_BATCH = 256

_N_TUNING_QUERIES = 128
_MAX_DOUBLINGS = 60
_N_BISECTIONS = 6


@dataclass(frozen=True)
class HashSettings:
    """Parameters for the LSH index and for tuning its slot width.

    Tuning picks the smallest width at which ``n_probes`` buckets, across all tables, reach
    ``target_recall`` on a sample of at most ``sample_size`` vectors. Neighbors are closer in the
    full dataset than in a sample, so recall on the full dataset tends to be higher.
    """

    n_tables: int = 16
    n_projections: int = 14
    n_probes: int = 2048
    target_recall: float = 0.97
    sample_size: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(n_tables=self.n_tables, n_projections=self.n_projections)
        require_positive(n_probes=self.n_probes, sample_size=self.sample_size)


class HashFamily:
    """Hash functions for all tables. A bucket key is a random linear combination of its slots."""

    def __init__(self, dimension: int, width: float, settings: HashSettings) -> None:
        rng = np.random.default_rng(settings.seed)
        shape = (settings.n_tables, settings.n_projections)
        self._directions = (
            rng.normal(size=(dimension, *shape)).reshape(dimension, -1) / width
        )
        self._shifts = rng.random(shape)
        self._multipliers = rng.integers(1 << 63, size=shape)
        self._table_keys = rng.integers(1 << 63, size=settings.n_tables)
        self._n_probes = settings.n_probes
        # A table whose boundaries lie near the query may get twice its share of the probes.
        probes_per_table = 2 * -(-settings.n_probes // settings.n_tables)
        self._perturbations = perturbation_sets(
            settings.n_projections, probes_per_table
        ).T

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        batches = np.array_split(vectors, 1 + len(vectors) // _VECTORS_PER_BATCH)
        return np.concatenate(
            [self._keys_at(self._positions(batch)) for batch in batches]
        )

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for a query, lowest perturbation cost first."""
        positions = self._positions(query)
        slot_offsets = positions - np.floor(positions)
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=1)
        key_deltas = np.concatenate([-self._multipliers, self._multipliers], axis=1)
        order = distances.argsort(axis=1)
        costs = np.take_along_axis(distances, order, axis=1) ** 2 @ self._perturbations
        probe_deltas = (
            np.take_along_axis(key_deltas, order, axis=1) @ self._perturbations
        )
        keys = self._keys_at(positions)[:, None] + probe_deltas
        return keys.ravel()[costs.argsort(axis=None, kind="stable")[: self._n_probes]]

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projected = (vectors @ self._directions).reshape(
            *vectors.shape[:-1], *self._shifts.shape
        )
        return (projected + self._shifts).clip(-(2.0**62), 2.0**62)

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64)
        return (slots * self._multipliers).sum(axis=-1) + self._table_keys


class HashTables:
    """LSH tables for a set of vectors, stored as one sorted array of bucket keys."""

    def __init__(self, vectors: np.ndarray, family: HashFamily) -> None:
        keys = family.keys(vectors)
        order = keys.argsort(axis=None)
        self._family, self._size = family, len(vectors)
        self._keys = keys.ravel()[order]
        self._rows = order // keys.shape[1]

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices of the vectors in the query's probed buckets."""
        probes = self._family.probes(query)
        starts, ends = (
            np.searchsorted(self._keys, probes, side) for side in ("left", "right")
        )
        is_candidate = np.zeros(self._size, dtype=bool)
        is_candidate[self._rows[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate)


def euclidean_distances(
    query: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute distances to the given rows, subtracting first to keep small distances precise."""
    squared_distances = np.empty(len(rows))
    for start in range(0, len(rows), _VECTORS_PER_BATCH):
        batch_slice = slice(start, start + _VECTORS_PER_BATCH)
        differences = vectors.take(rows[batch_slice], axis=0)
        differences -= query
        squared_distances[batch_slice] = np.square(differences, out=differences).sum(
            axis=1
        )
    return np.sqrt(squared_distances)


def fit_hash_family(sample: np.ndarray, k: int, settings: HashSettings) -> HashFamily:
    """Fit the smallest slot width that meets the target recall for the first sample vectors."""
    queries = sample[:_N_TUNING_QUERIES]
    true_neighbors = []
    radii = []
    for row, query in enumerate(queries):
        distances = euclidean_distances(query, sample, np.arange(len(sample)))
        nearest = distances.argsort(kind="stable")
        true_neighbors.append(nearest[nearest != row][:k])
        radii.append(distances[true_neighbors[-1]].max(initial=0))

    def meets_target_recall(width: float) -> bool:
        family = HashFamily(sample.shape[1], width, settings)
        n_found = sum(
            np.isin(family.keys(sample[rows]), family.probes(query)).any(axis=1).sum()
            for query, rows in zip(queries, true_neighbors, strict=True)
        )
        return n_found >= settings.target_recall * sum(map(len, true_neighbors))

    median_radius = float(np.median([radius for radius in radii if radius > 0] or [1]))
    candidate_widths = median_radius * 2.0 ** np.arange(1, _MAX_DOUBLINGS)
    high = next(filter(meets_target_recall, candidate_widths), candidate_widths[-1])
    low = high / 2
    for _ in range(_N_BISECTIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if meets_target_recall(mid) else (mid, high)
    return HashFamily(sample.shape[1], high, settings)


@lru_cache
def perturbation_sets(n_projections: int, n_sets: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as rows of a binary matrix.

    Columns are slot boundaries ordered from nearest to farthest, so the first and last belong to
    the same projection, and so on. A set cannot cross both boundaries of a projection.
    """
    m = n_projections
    rank = np.arange(1, m + 1)
    near_costs = rank * (rank + 1) / (4 * (m + 1) * (m + 2))
    costs = np.concatenate([near_costs, (1 - rank / (m + 1) + near_costs)[::-1]])

    selected, heap = [[]], [(costs[0], [0])]
    while heap and len(selected) < n_sets:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * m - 1 - boundary in boundaries for boundary in boundaries):
            selected.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * m:
            for successor in (
                [*boundaries[:-1], next_boundary],
                [*boundaries, next_boundary],
            ):
                heapq.heappush(heap, (costs[successor].sum(), successor))
    return np.array(
        [np.isin(np.arange(2 * m), boundaries) for boundaries in selected],
        dtype=np.int64,
    )
