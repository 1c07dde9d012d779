"""Tests for the built-in queries on sample and empty tables, and for the end-to-end pipeline."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from alsoliked.llm import queries, queries_sql
from alsoliked.llm.tables import read_embeddings, read_labels
from alsoliked.llm.vector_search import find_exact_nearest_vectors, recall
from alsoliked.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    replace_random_words,
    library,
    reference_token_ids,
    random_text,
)
from tests.support import (
    assert_same_table,
    data_folder,
    make_df,
    collect_as_dict,
    run_sql,
    collect_sorted,
)

STATEMENTS = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passage_removal: queries_sql.WORDS_AFTER_SUBSTRING_DEDUP,
}
QUERIES = [
    *STATEMENTS,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.token_file_index,
    queries.embedding_neighbors,
    queries.class_model_scores,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def sample_texts():
    table = pq.read_table(f"{data_folder('sf0.001')}/documents.parquet").sort_by(
        "doc_id"
    )
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def to_uint32_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    data_dir = data_folder("sf0.01")
    expected = run_sql(data_dir, STATEMENTS[query], ["documents"])
    assert_same_table(query(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_no_rows_for_empty_tables(spark, query, tmp_path):
    for name in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_bpe_round_trip_matches_reference_tokenizer(spark):
    expected = []
    for doc_id, text in sample_texts().items():
        ids = reference_token_ids(queries.BYTE_TOKENIZER, text)
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (to_uint32_bytes(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert (
        collect_sorted(queries.bpe_round_trip(spark, data_folder("sf0.001")))
        == expected
    )


def test_token_file_index_matches_reference_tokenizer(spark):
    expected, start = [], 0
    for doc_id, text in sample_texts().items():
        ids = [*reference_token_ids(queries.WORD_TOKENIZER, text), queries.END_ID]
        expected.append((doc_id, start, len(ids), zlib.crc32(to_uint32_bytes(ids))))
        start += len(ids)
    assert (
        collect_sorted(queries.token_file_index(spark, data_folder("sf0.001")))
        == expected
    )


def test_pieces_match_reference_tokenizer_and_pack_efficiently(spark):
    ids = {
        n: [*reference_token_ids(queries.BYTE_TOKENIZER, text), 2]
        for n, text in sample_texts().items()
    }
    pieces = queries.packed_pieces(spark, data_folder("sf0.001")).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(to_uint32_bytes(ids[p.doc_id][p.start :][: p.length]))
        for p in pieces
    )
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert sum(p.length for p in pieces) > 0.97 * 1024 * len(
        {p.sequence_id for p in pieces}
    )


def test_embedding_neighbors_have_high_recall(spark):
    data_dir = data_folder("sf0.1")
    vectors_df = read_embeddings(spark, data_dir)
    exact_df = find_exact_nearest_vectors(
        vectors_df, vectors_df.where("vec_id % 100 = 0")
    )
    assert recall(queries.embedding_neighbors(spark, data_dir), exact_df) >= 0.9


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    scores_df = queries.class_model_scores(spark, data_folder("sf0.01")).where(
        "held_out"
    )
    assert (
        scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.15
    )


def test_toxicity_model_is_accurate_on_held_out_labels(spark):
    data_dir = data_folder("sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = scores_df.join(read_labels(spark, data_dir), "doc_id")
    positive_rate_by_label = collect_as_dict(
        labeled_df.groupBy("toxic").avg("predicted")
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.02


def test_pipeline_applies_each_stage_and_packs_clean_documents(spark, tmp_path):
    # "dolt" is a placeholder for a toxic term.
    clean_texts = {n: random_text(n, 150) for n in range(40)} | {
        40: None,
        41: random_text("long", 20_000),
    }
    repeated_passage = " ".join(clean_texts[2].split()[:60])
    rows = [
        *clean_texts.items(),
        *((n, f"{random_text(n, 50)} dolt") for n in range(50, 60)),
        *[
            (0, clean_texts[0]),
            (60, clean_texts[0].replace(" ", "\n")),
            (61, ""),
            (None, clean_texts[3]),
        ],
        (70, replace_random_words(clean_texts[1], 0, 1)),
        (80, f"own words {repeated_passage} {random_text('own', 100)}"),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = make_df(
        spark, [(n, int(n >= 50)) for n in range(60)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    row_counts, result_df = [], docs_df
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, result_df, str(tmp_path)))
        assert result_df.dtypes == docs_df.dtypes
        row_counts.append(result_df.count())
    expected_texts = clean_texts | {80: f"own words {random_text('own', 100)}"}
    assert row_counts == [48, 44, 43, 43]
    assert collect_sorted(result_df) == [
        (n, x, *CONFLICTING_COLUMNS, x and len(x)) for n, x in expected_texts.items()
    ]

    ids = {doc_id: [] for doc_id in expected_texts}
    packed_df = corpus_pipeline.pack_documents(spark, result_df, str(tmp_path))
    for doc_id, _, piece in collect_sorted(packed_df, "doc_id", "piece", "token_ids"):
        ids[doc_id] += piece
    decode = library(queries.BYTE_TOKENIZER).decode
    assert {n: decode(x[:-1]) or None for n, x in ids.items()} == expected_texts
