"""Term counting and feature selection for binary document classification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.llm.batches import Columns, column, map_slices
from alsoliked.llm.block_max import SparseVectors
from alsoliked.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from alsoliked.llm.words import TokenizedTexts, split_words
from alsoliked.sources.scratch import materialize

N_TOTALS = 2

_TERM_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"
_MAX_TERM_LENGTH = 100

# A stem such as "idiot*" matches all longer words with that prefix, regardless of language.
_STEM_LENGTHS = range(4, 9)
_STEM_MARK = "*"

# A term must meet both a minimum odds ratio for the positive class and a minimum G-test statistic
# (a p-value of about 1e-4).
_MIN_ODDS_RATIO = 4.0
_MIN_SIGNIFICANCE = 15.0
_CANDIDATE_TERMS_PER_EXAMPLE = 2


def count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[pa.Array, SparseVectors]:
    """Return the vocabulary (all terms if ``None``) and each text's counts in vocabulary order.

    Terms are words (lowercased runs of letters and digits) and their stems. If a vocabulary is
    given, each word counts only toward the first term it matches.
    """
    return _build_count_vectors(split_words(texts), vocabulary)


def count_with_totals(texts: pa.Array, vocabulary: pa.Array) -> SparseVectors:
    """Return each text's term counts, plus their sum and its word count if any term matches.

    The two totals are extra features, indexed after the vocabulary.
    """
    words = split_words(texts)
    counts = _build_count_vectors(words, vocabulary)[1]
    terms = counts.terms
    has_terms = counts.terms.lengths > 0
    n_matches = np.bincount(terms.owners, counts.weights, len(texts))
    totals = np.column_stack([n_matches, words.codes.lengths])[has_terms]
    insert_positions = np.repeat(terms.offsets[1:][has_terms], N_TOTALS)
    codes = np.tile(len(vocabulary) + np.arange(N_TOTALS), len(totals))
    offsets = terms.offsets + N_TOTALS * lengths_to_offsets(has_terms)
    return SparseVectors(
        Ragged(np.insert(terms.values, insert_positions, codes), offsets),
        np.insert(counts.weights, insert_positions, totals.ravel()),
    )


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select terms that predict a true label from ``text, label`` rows, words before stems.

    Each positive example contributes its top-ranked significant terms. Otherwise, a positive text
    with many near duplicates would make all its rare words look discriminative. An example falls
    back to stems only if it has too few significant words: stems pool the counts of word forms that
    are individually too rare to be significant.
    """
    candidates = _select_significant_terms(examples, max_terms)

    def select_top_terms(batch: pa.RecordBatch) -> Columns:
        terms = count_terms(batch["text"], candidates)[1].terms
        top_indices = concat_ranges(
            terms.offsets[:-1], np.minimum(terms.lengths, _CANDIDATE_TERMS_PER_EXAMPLE)
        )
        return [np.unique(terms.values[top_indices])]

    selected = map_slices(
        examples.where("label").select("text"), select_top_terms, "term bigint"
    )
    return candidates.take(column(selected.distinct().toArrow(), "term").sort())


def _build_count_vectors(
    words: TokenizedTexts, vocabulary: pa.Array | None
) -> tuple[pa.Array, SparseVectors]:
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary), _TERM_SEPARATOR_PATTERN
    )
    forms = [tokens.flatten(), *_iter_stems(tokens.flatten(), vocabulary)]
    if vocabulary is None:
        vocabulary = pc.unique(pa.concat_arrays(forms))
        vocabulary = vocabulary.filter(pc.not_equal(vocabulary, ""))
        matches = [pc.index_in(form, vocabulary) for form in forms]
    else:
        matches = [
            pc.min_element_wise(*(pc.index_in(form, vocabulary) for form in forms))
        ]
    codes = np.column_stack(
        [match.fill_null(-1).to_numpy() for match in matches]
    ).ravel()
    word_terms = Ragged(codes, tokens.offsets.to_numpy() * len(matches)).where(
        codes >= 0
    )
    matched_words = words.codes.where((word_terms.lengths > 0)[words.codes.values])
    text_terms = word_terms.take(matched_words.values).joined(matched_words.offsets)

    n_terms = max(len(vocabulary), 1)
    keys, counts = np.unique(
        text_terms.owners * n_terms + text_terms.values, return_counts=True
    )
    terms = Ragged(
        keys % n_terms, np.searchsorted(keys, np.arange(len(text_terms) + 1) * n_terms)
    )
    return vocabulary, SparseVectors(terms, counts)


def _iter_stems(words: pa.Array, vocabulary: pa.Array | None) -> Iterator[pa.Array]:
    """Yield the stems for each length that can match, with null for words not longer than it."""
    stem_lengths = _STEM_LENGTHS
    word_lengths = pc.utf8_length(words)
    if vocabulary is not None:
        known_stems = vocabulary.filter(pc.ends_with(vocabulary, _STEM_MARK))
        stem_lengths = {len(stem) - 1 for stem in known_stems.to_pylist()}
    for length in stem_lengths:
        stems = pc.utf8_rpad(
            pc.utf8_slice_codeunits(words, 0, length), length + 1, _STEM_MARK
        )
        yield pc.if_else(pc.greater(word_lengths, length), stems, None)


def _select_significant_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    def count_docs_by_class(batch: pa.RecordBatch) -> Columns:
        vocabulary, counts = count_terms(batch["text"], None)
        is_positive = batch["label"].to_numpy(zero_copy_only=False)[counts.terms.owners]
        terms_by_class = (
            counts.terms.values[mask] for mask in (is_positive, ~is_positive)
        )
        return vocabulary, *(
            np.bincount(ids, minlength=len(vocabulary)) for ids in terms_by_class
        )

    doc_freqs = materialize(
        map_slices(
            examples,
            count_docs_by_class,
            "term string, n_with bigint, n_without bigint",
        )
        .groupBy("term")
        .agg(F.sum("n_with").alias("n_with"), F.sum("n_without").alias("n_without"))
    )
    # The base rate is the positive rate over rows, or over terms if positive texts are longer.
    (row_rate,) = examples.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()
    (term_rate,) = doc_freqs.selectExpr(
        "(sum(n_with) + 1) / (sum(n_with + n_without) + 2)"
    ).first()
    base_rate = max(row_rate, term_rate or 0)

    n_positive = F.col("n_with")
    n_negative = F.col("n_without")
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.log(n / (rate * (n_positive + n_negative)))).otherwise(0)
        for n, rate in ((n_positive, base_rate), (n_negative, 1 - base_rate))
    )
    is_stem = F.col("term").endswith(_STEM_MARK)
    top_terms = (
        doc_freqs.where(
            n_positive / base_rate >= _MIN_ODDS_RATIO * n_negative / (1 - base_rate)
        )
        .where(
            (g_statistic >= _MIN_SIGNIFICANCE) & (F.length("term") <= _MAX_TERM_LENGTH)
        )
        .orderBy(is_stem, g_statistic.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
    )
    return column(top_terms.toArrow(), "term")
