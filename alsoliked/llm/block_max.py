"""Exact top-k cosine search with a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from alsoliked.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128

_QUERIES_PER_BATCH = 256
# Round similarities to this precision so that floating-point summation order cannot break ties.
_DECIMALS = 9


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors stored as distinct terms per vector and a parallel array of positive weights."""

    terms: Ragged
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.terms)

    def take(self, indices: np.ndarray) -> "SparseVectors":
        """Return the vectors at the given indices."""
        weights = Ragged(self.weights, self.terms.offsets).take(indices).values
        return SparseVectors(self.terms.take(indices), weights)

    def normalized(self) -> "SparseVectors":
        """Return the L2-normalized vectors. Empty vectors stay empty."""
        row_idx = self.terms.owners
        norms = np.sqrt(np.bincount(row_idx, self.weights**2))
        return SparseVectors(self.terms, self.weights / norms[row_idx])


class BlockMaxIndex:
    """Posting lists split into blocks of vectors, with each term's maximum weight per block."""

    def __init__(self, vectors: SparseVectors, n_terms: int) -> None:
        self._n_blocks = -(-len(vectors) // BLOCK_SIZE)
        blocks, slots = np.divmod(vectors.terms.owners, BLOCK_SIZE)
        list_ids = vectors.terms.values.astype(np.int64) * self._n_blocks + blocks
        order = np.argsort(list_ids, kind="stable")
        self._slots = slots[order]
        self._weights = vectors.weights[order]
        self._starts = lengths_to_offsets(
            np.bincount(list_ids, minlength=n_terms * self._n_blocks)
        )
        self._maxima = np.zeros((n_terms, self._n_blocks))
        np.maximum.at(self._maxima.ravel(), list_ids, vectors.weights)

    def search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` dot products and the indices of the matching vectors.

        Ties go to the lower index. If fewer than ``k`` vectors share a term with the query, its
        scores are padded with zeros.
        """
        scores = np.zeros((len(queries), k))
        indices = np.full((len(queries), k), -1)
        non_empty = np.flatnonzero(queries.terms.lengths)
        for start in range(0, len(non_empty), _QUERIES_PER_BATCH):
            batch = non_empty[start : start + _QUERIES_PER_BATCH]
            scores[batch], indices[batch] = self._search(queries.take(batch), k)
        return scores, indices

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scan blocks by descending upper bound until none can reach a query's k-th best score."""
        dense = np.zeros((len(queries), len(self._maxima)))
        dense[queries.terms.owners, queries.terms.values] = queries.weights
        upper_bounds = dense @ self._maxima
        scores = np.zeros((len(queries), k))
        indices = np.full((len(queries), k), -1)
        for blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            bound = upper_bounds[np.arange(len(queries)), blocks]
            active = np.flatnonzero(
                (bound > 0) & (bound + 10.0**-_DECIMALS >= scores[:, -1])
            )
            if not active.size:
                break
            candidate_scores = self.block_products(queries.take(active), blocks[active])
            candidate_idx = blocks[active, None] * BLOCK_SIZE + np.arange(BLOCK_SIZE)
            candidate_scores = np.hstack([scores[active], candidate_scores])
            candidate_idx = np.hstack([indices[active], candidate_idx])
            top_k = np.lexsort((candidate_idx, -candidate_scores))[:, :k]
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)
            indices[active] = np.take_along_axis(candidate_idx, top_k, axis=1)
        return scores, indices

    def block_products(self, queries: SparseVectors, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot products of each query with the vectors in its assigned block."""
        query_idx = queries.terms.owners
        list_ids = (
            queries.terms.values.astype(np.int64) * self._n_blocks + blocks[query_idx]
        )
        lengths = self._starts[list_ids + 1] - self._starts[list_ids]
        postings = concat_ranges(self._starts[list_ids], lengths)
        flat_idx = np.repeat(query_idx * BLOCK_SIZE, lengths) + self._slots[postings]
        term_scores = np.repeat(queries.weights, lengths) * self._weights[postings]
        scores = np.bincount(flat_idx, term_scores, len(queries) * BLOCK_SIZE)
        return scores.reshape(-1, BLOCK_SIZE).round(_DECIMALS)
