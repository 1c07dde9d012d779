"""Tests for substring deduplication, against a brute-force sliding-window reference."""

from collections import Counter

import numpy as np
import pytest

from alsoliked.llm.count_min import CountMinSketch
from alsoliked.llm.substring_dedup import drop_repeated_passages, find_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    by_id,
    make_documents_df,
    random_text,
    split_words,
)
from tests.support import executed_plan, collect_sorted

PASSAGE = random_text("shared", 30)


def brute_force_dedup(rows, window):
    seen, results = set(), Counter()
    for doc_id, text in sorted(rows, key=by_id):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
        results[
            doc_id, remaining_words, len(words), len(removed), frozenset(removed)
        ] += 1
    return results


def collect_report_rows(report_df):
    return Counter(
        (
            row.doc_id,
            tuple(split_words(row.text)),
            row.n_words,
            row.n_removed,
            frozenset(
                start + n for start, length in row.removed for n in range(length)
            ),
        )
        for row in report_df.collect()
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(1, 9000), (4, 3000), (20, 3000), (20, 1 << 22)]
)
def test_dedup_matches_brute_force_across_block_sizes(spark, window, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(n, n)}\n{PASSAGE} {random_text(-n, n % 7)}"
            for n in range(40)
        ),
        *(random_text(n, 100, vocabulary=3) for n in range(20)),
        PASSAGE.upper(),
        "echo " * 500,
        f"{random_text('long', 9000)} {PASSAGE} {random_text('long', 1000)}",
    ]
    rows = [*((n * 37 % 101, text) for n, text in enumerate(texts)), (None, PASSAGE)]
    report_df = find_repeated_passages(
        make_documents_df(spark, rows), window, block_bytes
    )
    assert collect_report_rows(report_df) == brute_force_dedup(rows, window)


def test_duplicate_rows_across_blocks_keep_one_copy_of_text(spark):
    rows = [
        *[(5, PASSAGE)] * 60,
        *((n, random_text(n, 25)) for n in range(6, 60)),
        (70, PASSAGE),
    ]
    assert collect_report_rows(
        find_repeated_passages(make_documents_df(spark, rows), 20, 3000)
    ) == brute_force_dedup(rows, 20)


def test_preserves_whitespace_and_extra_columns_and_shuffles_text_once(spark):
    rows = [(1, "a b c d"), (2, " x\ty\n\na b c\nz  a b c "), (3, None), (4, "b c d")]
    deduped_df = drop_repeated_passages(make_documents_df(spark, rows), window=3)
    expected = [(1, "a b c d"), (2, " x\ty\n\nz"), (3, None), (4, "")]
    assert collect_sorted(deduped_df) == [
        (*row, *CONFLICTING_COLUMNS) for row in expected
    ]
    assert executed_plan(deduped_df).count("ReusedExchange") == 2


def test_preserves_columns_of_any_type(spark):
    docs_df = spark.range(3).selectExpr(
        "int(id) AS doc_id",
        "concat('text ', id) AS text",
        "timestamp_seconds(id) AS `seen.at`",
        "map('k', array(id)) AS tags",
        "named_struct('text', 1.5, 'raw', X'00ff') AS nested",
        "NULL AS nothing",
    )
    deduped_df = drop_repeated_passages(docs_df)
    assert (
        deduped_df.dtypes == docs_df.dtypes
        and deduped_df.orderBy("doc_id").collect() == docs_df.collect()
    )


def test_count_min_sketch_never_underestimates_and_rarely_overestimates():
    keys = (
        np.random.default_rng(0).integers(0, 300_000, 1 << 16).astype(np.uint32) * 9973
    )
    sketch = CountMinSketch(len(keys))
    for batch in np.array_split(keys, 3):
        sketch.add(batch)
    distinct_keys, counts = np.unique(keys, return_counts=True)
    assert (sketch.estimate(distinct_keys) >= counts).all()
    assert (sketch.estimate(distinct_keys) > counts).mean() < 0.03
    sketch.add(np.repeat(distinct_keys[:1], 1000))
    assert sketch.estimate(distinct_keys[:1]) == 255
