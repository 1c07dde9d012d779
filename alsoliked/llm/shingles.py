"""Word shingling and Jaccard similarity for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from alsoliked.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from alsoliked.llm.words import TokenizedTexts, hash_spans, split_words
from alsoliked.validation import require_positive


@dataclass(frozen=True)
class SimilarityRule:
    """Defines near duplicates as texts with a Jaccard similarity of at least ``threshold``.

    A text's shingle set holds its distinct sequences of ``shingle_size`` words, after ASCII
    lowercasing. A shorter text yields a single shingle, and a text with no words an empty set.
    """

    shingle_size: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        require_positive(shingle_size=self.shingle_size)
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    def is_reached(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` for integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def hashed_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as sorted 64-bit hashes, comparable across batches."""
        words, starts, ends = self._spans(texts)
        hashes = hash_spans(words.hashes()[0][words.codes.values], starts.values, ends)
        return _deduplicate_shingles(Ragged(hashes, starts.offsets))

    def exact_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's shingle set as collision-free ids, valid only within this batch."""
        words, starts, ends = self._spans(texts)
        shingles = np.empty((len(ends), self.shingle_size), dtype=np.int32)
        for position in range(self.shingle_size):
            word_codes = words.codes.values.take(starts.values + position, mode="clip")
            shingles[:, position] = np.where(
                starts.values + position < ends, word_codes, -1
            )
        shingle_words = Ragged(
            shingles.ravel(), np.arange(len(ends) + 1) * self.shingle_size
        )
        shingle_ids = (
            shingle_words.to_binary().dictionary_encode().indices.to_numpy().copy()
        )
        return _deduplicate_shingles(Ragged(shingle_ids, starts.offsets))

    def _spans(self, texts: pa.Array) -> tuple[TokenizedTexts, Ragged, np.ndarray]:
        words = split_words(pc.ascii_lower(texts))
        sizes = np.minimum(words.codes.lengths, self.shingle_size)
        counts = np.where(sizes > 0, words.codes.lengths - sizes + 1, 0)
        starts = concat_ranges(words.codes.offsets[:-1], counts)
        return (
            words,
            Ragged(starts, lengths_to_offsets(counts)),
            starts + np.repeat(sizes, counts),
        )


class JaccardVerifier:
    """Verifies near duplicates within a batch of texts using exact Jaccard similarity."""

    def __init__(self, texts: pa.Array, rule: SimilarityRule) -> None:
        self._rule = rule
        self._sets = rule.exact_sets(texts)
        self._is_own = np.zeros(self._sets.values.max(initial=0) + 1, dtype=bool)

    def resembles(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that are near duplicates of the query text."""
        query = self._sets[query_index]
        candidates = self._sets.take(candidate_indices)
        self._is_own[query] = True
        n_shared = np.diff(
            lengths_to_offsets(self._is_own[candidates.values])[candidates.offsets]
        )
        self._is_own[query] = False
        return self._rule.is_reached(
            n_shared, len(query) + candidates.lengths - n_shared
        )


def _deduplicate_shingles(sets: Ragged) -> Ragged:
    for shingles in sets:
        shingles.sort()
    return sets.where(run_start_mask(sets.owners, sets.values))
