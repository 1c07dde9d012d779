"""Document toxicity scoring with a k-nearest-neighbors classifier.

Similarity is the exact cosine of TF-IDF vectors. With a full vocabulary it would mostly reflect a
document's topic, so feature selection keeps only the words and stems that predict the labels (Yang
and Pedersen, 1997). Two extra features, the total counts of selected terms and of all words,
distinguish an isolated insult in a long text from a text full of them. Neighbor votes are weighted
by similarity, and Platt scaling converts the toxic vote fraction to a probability. The neighbors
and matched terms are returned to explain each score.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.llm.batches import Columns, column, map_column, map_slices
from alsoliked.llm.block_max import BlockMaxIndex, SparseVectors
from alsoliked.llm.documents import document_id, document_text, select_id_and_text
from alsoliked.llm.ragged import Ragged, lengths_to_offsets
from alsoliked.llm.sampling import hash_sample
from alsoliked.llm.terms import N_TOTALS, count_with_totals, select_discriminative_terms
from alsoliked.sources.scratch import materialize, scratch_scope
from alsoliked.validation import require_positive

# Prior weight for the non-toxic class, so a few low-similarity neighbors cannot dominate the score.
_BENEFIT_OF_DOUBT = 0.25
_NEWTON_STEPS = 50

_SCORES_SCHEMA = (
    "doc_id bigint, score double, terms array<string>, "
    "neighbors array<struct<example_id: bigint, similarity: double, toxic: boolean>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of training examples, capped in size by ``fit``, and its score calibration."""

    vocabulary: pa.Array
    rarity: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    n_neighbors: int
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_neighbors: int = 15,
        max_examples: int = 50_000,
        max_terms: int = 10_000,
    ) -> "ToxicityModel":
        """Fit the model on ``doc_id, toxic`` labels, computing IDF over all documents.

        Uses at most ``max_examples`` labelled ids, sampled by hash, and at most ``max_terms``
        words and stems. Labels that are null or have no document are ignored. Duplicate texts form
        one example, which is toxic if any of its labels is. Without examples, every score is 0.
        """
        require_positive(
            n_neighbors=n_neighbors, max_examples=max_examples, max_terms=max_terms
        )
        texts = select_id_and_text(docs)
        with scratch_scope(docs.sparkSession):
            examples = materialize(
                _sample_training_examples(texts, labels, max_examples)
            )
            vocabulary = select_discriminative_terms(examples, max_terms)
            ids, is_toxic, counts = _collect_examples(examples, vocabulary)
        idf = _compute_idf(texts, vocabulary)

        # Cluster examples by their strongest term so the per-block maxima stay selective.
        order = np.flatnonzero(counts.terms.lengths)
        order = order[
            np.argsort(counts.terms.values[counts.terms.offsets[order]], kind="stable")
        ]
        vectors = _tf_idf(counts.take(order), idf)
        index = BlockMaxIndex(vectors, len(idf))
        model = cls(vocabulary, idf, index, ids[order], is_toxic[order], n_neighbors)
        if not len(ids):
            return model
        toxic_fractions = np.zeros(len(ids))
        toxic_fractions[order] = model._shares_without_own_vote(vectors)
        slope, intercept = _fit_platt_scaling(toxic_fractions, is_toxic)
        return replace(model, slope=slope, intercept=intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, ``terms`` and ``neighbors`` for each row.

        The score depends only on the text. A text with no vocabulary terms, such as a null or empty
        one, has no neighbors and gets the lowest score. Neighbor ties are broken by text hash.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(self)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], *model_bc.value.judge(batch["text"])

        return map_slices(select_id_and_text(docs), score_batch, _SCORES_SCHEMA)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        model_bc = docs.sparkSession.sparkContext.broadcast(self)
        score = map_column(
            document_text(), lambda x: pa.array(model_bc.value.judge(x)[0]), "double"
        )
        return docs.where(score < threshold)

    def judge(self, texts: pa.Array) -> Columns:
        """Return the score, matched terms and nearest neighbors of each text."""
        counts = count_with_totals(texts, self.vocabulary)
        similarities, indices = self.index.search(
            _tf_idf(counts, self.rarity), self.n_neighbors
        )
        is_match = similarities > 0
        neighbors = pa.StructArray.from_arrays(
            [
                self.example_ids[indices[is_match]],
                similarities[is_match],
                self.is_toxic[indices[is_match]],
            ],
            ["example_id", "similarity", "toxic"],
        )
        terms = counts.terms.where(counts.terms.values < len(self.vocabulary))
        return (
            _sigmoid(
                self.slope * self._toxic_shares(similarities, indices) + self.intercept
            ),
            pa.ListArray.from_arrays(terms.offsets, self.vocabulary.take(terms.values)),
            pa.ListArray.from_arrays(
                lengths_to_offsets(is_match.sum(axis=1)), neighbors
            ),
        )

    def _toxic_shares(
        self, similarities: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        toxic_votes = similarities * np.append(self.is_toxic, False)[indices]
        return toxic_votes.sum(axis=1) / (similarities.sum(axis=1) + _BENEFIT_OF_DOUBT)

    def _shares_without_own_vote(self, examples: SparseVectors) -> np.ndarray:
        similarities, indices = self.index.search(examples, self.n_neighbors + 1)
        is_excluded = indices == np.arange(len(examples))[:, None]
        is_excluded[:, -1] |= ~is_excluded.any(axis=1)
        return self._toxic_shares(np.where(is_excluded, 0, similarities), indices)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = materialize(
        labels.select(document_id(), F.col("toxic").cast("boolean").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = hash_sample(valid_labels, "doc_id", max_examples, valid_labels.count())
    return (
        texts.join(with_join_hint(sample, max_examples), "doc_id")
        .groupBy(F.xxhash64("text").alias("text_hash"))
        .agg(
            F.min("doc_id").alias("doc_id"),
            *(F.max(x).alias(x) for x in ("label", "text")),
        )
    )


def _collect_examples(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, SparseVectors]:
    """Collect the ids, labels and term counts, deduplicated by id and sorted by text hash."""

    def count_terms(batch: pa.RecordBatch) -> Columns:
        counts = count_with_totals(batch["text"], vocabulary)
        list_arrays = (
            counts.terms.to_arrow(),
            Ragged(counts.weights, counts.terms.offsets).to_arrow(),
        )
        return batch["text_hash"], batch["doc_id"], batch["label"], *list_arrays

    schema = "text_hash bigint, doc_id bigint, label boolean, terms array<int>, counts array<int>"
    term_counts = map_slices(examples, count_terms, schema)
    first_row = F.min(F.struct(*term_counts.columns)).alias("first")
    table = (
        term_counts.groupBy("doc_id")
        .agg(first_row)
        .select("first.*")
        .toArrow()
        .sort_by("text_hash")
    )
    terms, counts = (
        Ragged.from_arrow(column(table, name)) for name in ("terms", "counts")
    )
    return (
        table["doc_id"].to_numpy(),
        table["label"].to_numpy(),
        SparseVectors(terms, counts.values),
    )


def _compute_idf(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF. The last feature, the total word count, has an IDF of 1."""

    def count_doc_freqs(batch: pa.RecordBatch) -> Columns:
        terms = count_with_totals(batch["text"], vocabulary).terms
        return np.unique(terms.values, return_counts=True)

    partial_counts = map_slices(
        texts.select("text"), count_doc_freqs, "term bigint, n bigint"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n_terms = len(vocabulary) + N_TOTALS
    doc_freqs = np.bincount(totals["term"].to_numpy(), totals["n"].to_numpy(), n_terms)
    doc_freqs[-1] = texts.count()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs))


def _tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Return normalized TF-IDF vectors. Square-root TF reflects term proportions, not length."""
    weights = np.sqrt(counts.weights) * idf[counts.terms.values]
    return SparseVectors(counts.terms, weights).normalized()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(x / 2)) / 2


def _fit_platt_scaling(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothing the targets keeps both finite."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = _sigmoid(design @ weights)
        hessian = (design.T * fitted * (1 - fitted)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - fitted))
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])
