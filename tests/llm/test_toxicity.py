"""Tests for the block-max index and k-NN toxicity scoring, using placeholder insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from alsoliked.llm.block_max import BlockMaxIndex, SparseVectors
from alsoliked.llm.ragged import Ragged
from alsoliked.llm.terms import count_terms, count_with_totals
from alsoliked.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import make_df, collect_as_dict, collect_sorted

INSULTS = ["grumble", "snarl", "blight", "wretch", "dolt", "tölpel"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def make_document_text(n):
    insults = random.Random(n).sample(INSULTS, 2) if n % 5 == 0 else []
    return f"{random_text(n, 40, 800)} {', '.join(insults).upper()}! {random_text(-n, 20, 800)}"


def to_sparse_vectors(dense):
    terms = Ragged.from_lists([np.flatnonzero(row) for row in dense])
    return SparseVectors(terms, dense[dense > 0])


@pytest.fixture(scope="module")
def model(spark):
    toxic_text = f"{random_text('rant', 60, 100_000)} snarl dolt"
    rows = [
        (
            n,
            (
                make_document_text(n)
                if n < 600
                else replace_random_words(toxic_text, n, 1)
            ),
        )
        for n in range(620)
    ]
    labels = [(n, int(n % 5 == 0 or n >= 600)) for n in [*range(400), *range(600, 620)]]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (5, 1), (9999, 1)]
    docs_df = make_documents_df(spark, [*rows, rows[0], (None, "snarl")])
    return ToxicityModel.fit(
        docs_df, make_df(spark, labels + edge_case_labels, LABEL_SCHEMA)
    )


def test_terms_ignore_case_and_punctuation():
    vocabulary, counts = count_terms(pa.array(["Oh, OH-no!", "", "Été no"]), None)
    assert vocabulary.to_pylist() == ["oh", "no", "été"]
    assert [row.tolist() for row in counts.terms] == [[0, 1], [], [1, 2]]
    assert counts.weights.tolist() == [2, 1, 1, 1]


def test_word_counts_toward_first_matching_term():
    assert count_terms(pa.array(["Tölpel"]), None)[0].to_pylist() == [
        "tölpel",
        "tölp*",
        "tölpe*",
    ]
    vocabulary = pa.array(["dolts", "dolt*"])
    counts = count_terms(pa.array(["dolts doltish DOLTHOOD dolt"]), vocabulary)[1]
    assert counts.terms[0].tolist() == [0, 1] and counts.weights.tolist() == [1, 2]


def test_appends_totals_only_for_texts_with_matching_terms():
    texts = pa.array(["fine", "snarl you dolt, dolt", "", "a snarl"])
    counts = count_with_totals(texts, pa.array(["dolt", "snarl"]))
    assert [row.tolist() for row in counts.terms] == [[], [0, 1, 2, 3], [], [1, 2, 3]]
    assert counts.weights.tolist() == [2, 1, 3, 4, 1, 1, 2]


def test_groups_rare_variants_by_prefix_and_learns_to_ignore_isolated_matches(spark):
    def make_text(n):
        n_insults, n_clean_words = {0: (4, 60), 1: (1, 600)}.get(n % 20, (0, 60))
        return " ".join(
            [
                random_text(n, n_clean_words, 100),
                *(f"dolt{n}x{k}" for k in range(n_insults)),
            ]
        )

    docs_df = make_documents_df(spark, [(n, make_text(n)) for n in range(1000)])
    labels_df = make_df(
        spark, [(n, int(n % 20 == 0)) for n in range(800)], LABEL_SCHEMA
    )
    scores_df = ToxicityModel.fit(docs_df, labels_df).score(
        docs_df.where("doc_id >= 800")
    )
    flagged = collect_as_dict(scores_df.where("score >= 0.5"), "doc_id", "terms")
    assert flagged == {n: ["dolt*"] for n in range(800, 1000, 20)}


def test_block_max_index_is_exact_and_skips_most_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 3, (4100, 30)) * (rng.random((4100, 30)) < 0.03)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    queries = dense[:100]
    vectors = dense[100:][dense[100:].argmax(axis=1).argsort()]
    index = BlockMaxIndex(to_sparse_vectors(vectors), 30)
    visited_blocks = []
    score_blocks = index.block_products
    monkeypatch.setattr(
        index,
        "block_products",
        lambda q, b: visited_blocks.extend(b) or score_blocks(q, b),
    )

    products, rows = index.search(to_sparse_vectors(queries), 7)
    all_products = (queries @ vectors.T).round(9)
    top_k_rows = np.argsort(-all_products, axis=1, kind="stable")[:, :7]
    assert (products == np.take_along_axis(all_products, top_k_rows, axis=1)).all()
    assert (rows == np.where(products > 0, top_k_rows, -1)).all()
    assert len(visited_blocks) < 0.2 * 100 * 32


def test_classifies_unlabeled_documents(spark, model):
    scores_df = model.score(
        make_documents_df(spark, [(n, make_document_text(n)) for n in range(400, 600)])
    )
    for doc_id, score in collect_as_dict(scores_df, "doc_id", "score").items():
        assert score > 0.9 if doc_id % 5 == 0 else score < 0.1


def test_toxic_near_duplicates_add_at_most_two_spurious_terms(model):
    vocabulary = set(model.vocabulary.to_pylist())
    assert vocabulary >= set(INSULTS) and len(vocabulary - set(INSULTS)) <= 2


def test_idf_includes_unlabeled_documents(model):
    doc_freq = sum("GRUMBLE" in make_document_text(n) for n in [0, *range(600)])
    idf = model.rarity[model.vocabulary.index("grumble").as_py()]
    assert idf == pytest.approx(1 + math.log(623 / (1 + doc_freq)))


def test_score_reports_matched_terms_and_nearest_neighbors(spark, model):
    example_length_text = f"{random_text('other', 58, 800)} you Blight, you wretch"
    (row,) = model.score(make_documents_df(spark, [(1, example_length_text)])).collect()
    nearest = row.neighbors[0]
    assert sorted(row.terms) == ["blight", "wretch"] and len(row.neighbors) == 15
    assert nearest.toxic and nearest.similarity == 1
    assert "BLIGHT" in make_document_text(
        nearest.example_id
    ) and "WRETCH" in make_document_text(nearest.example_id)


def test_drops_only_toxic_rows_regardless_of_term_position(spark, model):
    clean_rows = [(None, "fine"), (0, None), *enumerate(EDGE_CASE_TEXTS)]
    toxic_rows = [(None, "dolt"), *[(50, f"{random_text(0, 80_000, 800)} snarl")] * 2]
    filtered_df = model.drop_toxic(make_documents_df(spark, clean_rows + toxic_rows))
    assert collect_sorted(filtered_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in clean_rows
    ]


def test_max_examples_limits_training_sample(spark):
    docs_df = make_documents_df(spark, [(n, make_document_text(n)) for n in range(600)])
    labels_df = make_df(spark, [(n, int(n % 5 == 0)) for n in range(600)], LABEL_SCHEMA)
    assert (
        0
        < len(ToxicityModel.fit(docs_df, labels_df, max_examples=200).example_ids)
        < 60
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, [(n, make_document_text(n)) for n in range(3)])
    model = ToxicityModel.fit(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    assert model.drop_toxic(docs_df).count() == 3
