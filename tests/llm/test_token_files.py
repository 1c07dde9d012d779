"""Tests for ORC token files: round trip, file layout and index-based data skipping."""

from collections import Counter
from itertools import accumulate

import pytest
from pyarrow import orc

from alsoliked.llm.queries import WORD_TOKENIZER
from alsoliked.llm.token_files import OrcLayout, read_token_files, write_token_files
from alsoliked.llm.tokenizing import resolve_tokenizer_path
from alsoliked.sources.files import resolve_hadoop_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    reference_token_ids,
    random_text,
)
from tests.support import executed_plan, collect_sorted


def write(spark, rows, output_dir, layout=None):
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        make_documents_df(spark, rows), str(output_dir), tokenizer_path, 2, layout
    )
    return sorted((output_dir / "tokens").glob("*.orc"))


def test_round_trip_preserves_all_rows_in_doc_id_order(spark, tmp_path, configured):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(n, n) for n in range(40)),
    ]
    rows = [
        (None, "no id"),
        *((n * 37 % 101, text) for n, text in enumerate(texts)),
        (0, None),
    ]
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        part_files = write(spark, rows, tmp_path / "out")
    actual = read_token_files(spark, str(tmp_path / "out")).orderBy("start").collect()

    expected = Counter(
        (n, *reference_token_ids(WORD_TOKENIZER, text), 2) for n, text in rows
    )
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == expected
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(r.n_tokens for r in actual)
    ]
    file_doc_ids = [
        n
        for part_file in part_files
        for n in orc.read_table(part_file)["doc_id"].to_pylist()
    ]
    assert len(part_files) > 1
    assert (
        file_doc_ids
        == [row.doc_id for row in actual]
        == [n for n, _ in sorted(rows, key=by_id)]
    )


def test_stripes_are_run_length_encoded_and_indexed_by_id(spark, tmp_path):
    rows = [(2 * n, random_text(n, 30)) for n in range(3000)]
    (part_file,) = write(
        spark, rows, tmp_path / "out", OrcLayout(stripe_bytes=64 << 10)
    )
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_class.createReader(
        resolve_hadoop_path(spark, str(part_file))[1], options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {(s.getColumn(), s.getKind().name()) for s in footer.getStreamsList()}
    id_column, token_column = 1, 5

    assert len(reader.getStripes()) > 1
    assert {(id_column, "ROW_INDEX"), (id_column, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(token_column).getKind().name() == "DIRECT_V2"
    filtered_df = read_token_files(spark, str(tmp_path / "out")).where("doc_id = 4000")
    assert "EqualTo(doc_id,4000)" in executed_plan(filtered_df)
    assert collect_sorted(filtered_df, "token_ids") == [
        ([*reference_token_ids(WORD_TOKENIZER, random_text(2000, 30)), 2],)
    ]


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write(spark, [(1, "text")], tmp_path)
