"""A class-based bigram language model (Brown et al., 1992) for perplexity scoring.

    P(word | previous word) = P(its class | the previous class) * P(word | its class)

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Every word
in the corpus has its own count and a class. Frequent words are clustered individually. Rare words
have too little context for that, so those sharing a suffix are clustered as one unit, which also
assigns a class to out-of-vocabulary words. Word counts remain in a DataFrame.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.llm.batches import Columns, column, map_partitions, map_slices
from alsoliked.llm.documents import select_id_and_text
from alsoliked.llm.exchange import BOUNDARY, cluster_units
from alsoliked.llm.words import TokenizedTexts, split_words
from alsoliked.operators.groups import lookup_join
from alsoliked.sources.scratch import materialize, scratch_scope
from alsoliked.validation import require_positive

# Additive smoothing pseudocount, applied to every word.
SMOOTHING = 0.5

# Maximum number of frequent words whose counts are broadcast. The rest are looked up with a join.
MAX_BROADCAST_WORDS = 1 << 18
_MAX_BROADCAST_WORD_BYTES = 64

_END_TOKEN = ""
_SUFFIX_LENGTH = 3
_MIN_UNIT_COUNT = 5
_SLICES_PER_AGGREGATION = 10


@dataclass(frozen=True)
class ClassSettings:
    """Clustering settings: the number of classes, word units, suffix units and exchange rounds."""

    n_classes: int = 32
    n_words: int = 4096
    n_endings: int = 2048
    max_rounds: int = 10

    def __post_init__(self) -> None:
        require_positive(**vars(self))
        if self.n_classes < 2:
            raise ValueError(
                "the end token has a class of its own, so at least two are needed"
            )


@dataclass(frozen=True)
class UnitVocabulary:
    """The clustering units: the end token, frequent words, suffixes and one fallback unit."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word, including out-of-vocabulary words."""
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH), self.endings
        )
        unit_ids = pc.coalesce(
            pc.index_in(words, self.words), pc.add(suffix_ids, len(self.words))
        )
        return unit_ids.fill_null(len(self) - 1).to_numpy()


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. ``steps[c, d]`` is log10(P(d | c) / smoothed count of class d)."""

    word_counts: DataFrame
    frequent_words: pa.Table
    n_tokens: int
    n_distinct: int
    units: UnitVocabulary
    classes: np.ndarray
    steps: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: ClassSettings | None = None
    ) -> "ClassModel":
        """Fit the model on all tokens of all rows. An empty text contributes only the end token."""
        settings = settings or ClassSettings()
        texts = select_id_and_text(docs).select("text")
        counts = materialize(_count_words(texts))
        n_tokens, n_distinct, frequent_words = _summarize_word_counts(counts)
        units = _build_unit_vocabulary(counts, frequent_words, settings)
        with scratch_scope(docs.sparkSession):
            bigrams = _count_bigrams(texts, units)
            clustering = cluster_units(
                bigrams, len(units), settings.n_classes, settings.max_rounds
            )

        class_counts = np.bincount(
            clustering.classes,
            _compute_smoothed_counts(counts, units),
            settings.n_classes,
        )
        bigram_counts = clustering.class_contexts()[:, 0]
        # Smooth transitions toward the class unigram distribution, weighted as one observation per class.
        smoothed = bigram_counts + len(class_counts) * class_counts / class_counts.sum()
        transitions = (
            smoothed
            / smoothed.sum(axis=1, keepdims=True)
            / np.where(class_counts > 0, class_counts, 1)
        )
        transitions = np.log10(
            transitions, where=transitions > 0, out=np.full_like(transitions, -np.inf)
        )
        return cls(
            counts,
            frequent_words,
            n_tokens,
            n_distinct,
            units,
            clustering.classes,
            transitions,
        )

    def word_classes(self) -> DataFrame:
        """Return ``word, count, word_class`` for the vocabulary. The end token is the empty string."""
        units, classes = self.units, self.classes
        return map_slices(
            self.word_counts,
            lambda batch: (*batch.columns, classes[units.of(batch["word"])]),
            "word string, count bigint, word_class int",
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

        ``score`` is the log10 probability of the text including its end token, and ``base_score``
        is the same under a smoothed unigram model. ``n_known`` counts the tokens seen in training.
        """
        partial_scores = materialize(
            self._sums(docs).withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = partial_scores.select("row", F.explode("rare_words").alias("word"))
        correction = F.log10((F.col("count") + SMOOTHING) / SMOOTHING)
        rare_word_stats = (
            lookup_join(rare_words.hint("merge"), self.word_counts, "word")
            .groupBy("row")
            .agg(F.count("*").alias("n_found"), F.sum(correction).alias("bonus"))
        )
        emissions = F.col("emissions") + F.zeroifnull("bonus")
        log_normalizer = math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
        score = emissions + F.col("steps")
        return partial_scores.join(rare_word_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_frequent") + F.zeroifnull("n_found")).alias("n_known"),
            (emissions - F.col("n_tokens") * log_normalizer).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _sums(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores without a join, provisionally treating ``rare_words`` as unseen."""
        tables = (self.frequent_words, self.units, self.classes, self.steps)
        broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

        def score_batch(batch: pa.RecordBatch) -> Columns:
            frequent_words, units, classes, transitions = broadcast_tables.value
            tokens = _tokenize(batch["text"])
            codes = tokens.codes.values
            doc_starts = tokens.codes.offsets[:-1]
            indices = pc.index_in(tokens.vocabulary, frequent_words["word"])
            counts = frequent_words["count"].take(indices).fill_null(0).to_numpy()
            token_classes = classes[units.of(tokens.vocabulary)][codes]
            rare_codes = tokens.codes.where((counts == 0)[codes])
            return (
                batch["doc_id"],
                tokens.codes.lengths,
                tokens.codes.lengths - rare_codes.lengths,
                np.add.reduceat(np.log10(counts + SMOOTHING)[codes], doc_starts),
                np.add.reduceat(
                    transitions[np.roll(token_classes, 1), token_classes], doc_starts
                ),
                pa.ListArray.from_arrays(
                    rare_codes.offsets, tokens.vocabulary.take(rare_codes.values)
                ),
            )

        schema = (
            "doc_id bigint, n_tokens bigint, n_frequent bigint, emissions double, steps double, "
            "rare_words array<string>"
        )
        return map_slices(select_id_and_text(docs), score_batch, schema)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text and append the end token, which doubles as the next text's start token."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    return TokenizedTexts(vocabulary, words.codes.each_ending_in(len(words.vocabulary)))


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        return tokens.vocabulary, np.bincount(tokens.codes.values)

    partial_counts = map_slices(texts, count_batch, "word string, count bigint")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _summarize_word_counts(counts: DataFrame) -> tuple[int, int, pa.Table]:
    """Return the token count, the vocabulary size and the top words by descending frequency."""
    bit_length = F.length(F.bin("count"))
    buckets = counts.groupBy(bit_length).agg(F.sum("count"), F.count("*")).collect()
    n_tokens, n_distinct, cutoff_bits = 0, 0, 0
    for bucket_bits, bucket_tokens, bucket_words in sorted(buckets, reverse=True):
        n_tokens = n_tokens + bucket_tokens
        n_distinct = n_distinct + bucket_words
        if n_distinct > MAX_BROADCAST_WORDS:
            cutoff_bits = max(cutoff_bits, bucket_bits)
    is_short = F.octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
    frequent_words = counts.where(
        (F.col("count") >= 1 << cutoff_bits) & is_short
    ).toArrow()
    return (
        n_tokens,
        n_distinct,
        frequent_words.sort_by([("count", "descending"), ("word", "ascending")]),
    )


def _build_unit_vocabulary(
    counts: DataFrame, frequent_words: pa.Table, settings: ClassSettings
) -> UnitVocabulary:
    is_unit = (pc.field("count") >= _MIN_UNIT_COUNT) & (pc.field("word") != _END_TOKEN)
    words = frequent_words.filter(is_unit)["word"][: settings.n_words].to_pylist()
    words.insert(BOUNDARY, _END_TOKEN)
    suffixes = (
        counts.groupBy(F.right("word", F.lit(_SUFFIX_LENGTH)).alias("ending"))
        .agg(F.count("*").alias("n_words"))
        .where(F.col("n_words") >= _MIN_UNIT_COUNT)
        .orderBy(F.desc("n_words"), "ending")
        .limit(settings.n_endings)
    )
    return UnitVocabulary(pa.array(words), column(suffixes.toArrow(), "ending"))


def _count_bigrams(texts: DataFrame, units: UnitVocabulary) -> DataFrame:
    def encode_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens = _tokenize(batch["text"])
        unit_ids = units.of(tokens.vocabulary)[tokens.codes.values]
        bigram_keys = np.roll(unit_ids, 1) * len(units) + unit_ids
        return bigram_keys.astype(np.min_scalar_type(len(units) ** 2))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bigram_keys in batched(
            map(encode_bigrams, batches), _SLICES_PER_AGGREGATION
        ):
            yield np.unique(np.concatenate(bigram_keys), return_counts=True)

    return (
        map_partitions(texts, count_partition, "pair bigint, count bigint")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            f"pair DIV {len(units)} AS left", f"pair % {len(units)} AS right", "count"
        )
    )


def _compute_smoothed_counts(counts: DataFrame, units: UnitVocabulary) -> np.ndarray:
    """Return each unit's smoothed count. Suffix and fallback units reserve mass for unseen words."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unit_counts = np.zeros(len(units))
        for batch in batches:
            np.add.at(
                unit_counts,
                units.of(batch["word"]),
                batch["count"].to_numpy() + SMOOTHING,
            )
        yield np.arange(len(units)), unit_counts

    partial_counts = map_partitions(counts, sum_partition, "unit int, mass double")
    totals = partial_counts.groupBy("unit").agg(F.sum("mass").alias("mass")).toArrow()
    unit_counts = np.zeros(len(units))
    unit_counts[totals["unit"].to_numpy()] = totals["mass"].to_numpy()
    unit_counts[len(units.words) :] += SMOOTHING
    return np.maximum(unit_counts, SMOOTHING)
