"""Test the class bigram model against a reference computation and on held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from alsoliked.llm import class_lm
from alsoliked.llm.class_lm import ClassModel, ClassSettings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import collect_as_dict, members, collect_sorted

PARTS_OF_SPEECH = [
    ["the", "a", "this", "that"],
    ["red", "old", "tall", "quiet", "odd"],
    ["cat", "dog", "owl", "fox", "elk", "bee"],
    ["runs", "sleeps", "sings", "waits"],
]
SETTINGS = ClassSettings(n_classes=8)


def random_sentences(seed, n_sentences):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(pos_words)
        for _ in range(n_sentences)
        for pos_words in PARTS_OF_SPEECH
    )


def tokenize(text):
    return [*split_words(text, lower=True), ""]


@pytest.fixture(scope="module")
def grammar(spark):
    return ClassModel.fit(
        make_documents_df(spark, [(n, random_sentences(n, 10)) for n in range(60)]),
        SETTINGS,
    )


def test_no_class_mixes_parts_of_speech(grammar):
    for words in members(
        collect_sorted(grammar.word_classes(), "word_class", "word")
    ).values():
        assert any(words <= set(pos_words) for pos_words in [*PARTS_OF_SPEECH, [""]])


def test_outperforms_unigram_baseline_on_held_out_but_not_reversed_text(spark, grammar):
    held_out_text = random_sentences("held out", 20)
    rows = [
        (0, held_out_text),
        (1, " ".join(reversed(held_out_text.split()))),
        (2, random_text(0, 80)),
    ]
    scores_df = grammar.score(make_documents_df(spark, rows))
    gain = collect_as_dict(
        scores_df.selectExpr("doc_id", "(score - base_score) / n_tokens")
    )
    perplexity = collect_as_dict(scores_df, "doc_id", "perplexity")
    assert gain[0] > 0.5 and gain[1] < 0
    assert perplexity[0] < 6 < perplexity[1] < perplexity[2]


@pytest.mark.parametrize("max_broadcast_words", [25, 1 << 18])
def test_scores_match_reference_model(spark, monkeypatch, max_broadcast_words):
    monkeypatch.setattr(class_lm, "MAX_BROADCAST_WORDS", max_broadcast_words)
    train_texts = [
        *EDGE_CASE_TEXTS,
        random_sentences(0, 3000),
        *(random_text(n, 200, 900) for n in range(9)),
    ]
    model = ClassModel.fit(make_documents_df(spark, enumerate(train_texts)), SETTINGS)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    def get_class_ids(tokens):
        return model.classes[model.units.of(pa.array(tokens))].tolist()

    class_totals = np.bincount(
        get_class_ids(list(counts)), np.array(list(counts.values())) + 0.5, 8
    )
    class_totals += 0.5 * np.bincount(
        model.classes[len(model.units.words) :], minlength=8
    )
    transitions = np.tile(8 * class_totals / class_totals.sum(), (8, 1))
    for text in train_texts:
        np.add.at(
            transitions,
            (get_class_ids(["", *tokenize(text)[:-1]]), get_class_ids(tokenize(text))),
            1,
        )
    transitions /= transitions.sum(axis=1, keepdims=True)

    def compute_expected_row(doc_id, text):
        tokens = tokenize(text)
        class_ids = get_class_ids(["", *tokens])
        smoothed = np.array([counts[token] + 0.5 for token in tokens])
        base_score = np.log10(
            smoothed / (counts.total() + 0.5 * (len(counts) + 1))
        ).sum()
        score = np.log10(
            transitions[class_ids[:-1], class_ids[1:]]
            * smoothed
            / class_totals[class_ids[1:]]
        ).sum()
        metrics = (base_score, score, math.pow(10, -score / len(tokens)))
        return doc_id, len(tokens), (smoothed > 1).sum(), *map(pytest.approx, metrics)

    rows = [
        (None, "THE Cat"),
        (0, None),
        *enumerate([*train_texts, random_text("new", 300, 2000)]),
    ]
    assert collect_sorted(model.score(make_documents_df(spark, rows))) == [
        compute_expected_row(*row) for row in rows
    ]


def test_model_fit_on_empty_corpus_returns_finite_score(spark):
    model = ClassModel.fit(make_documents_df(spark, []), SETTINGS)
    (row,) = model.score(make_documents_df(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
