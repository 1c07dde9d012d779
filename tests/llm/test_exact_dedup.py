"""Test exact deduplication (a tree merge of digest runs) against grouping directly by text."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from alsoliked.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMNS,
    by_id,
    make_documents_df,
    random_text,
)
from tests.support import executed_plan, make_df, collect_sorted

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "a b ",
    "A b",
    "a\u00a0b",
]
TEXTS = [
    *WHITESPACE_VARIANTS,
    *EDGE_CASE_TEXTS,
    *["hot"] * 60,
    *[random_text(0, 50_000)] * 2,
]
ROWS = [
    *enumerate(TEXTS),
    (0, "a b"),
    (1, "a  b"),
    (None, "a b"),
    (None, "no id"),
    (None, "no id"),
]


def expected_groups():
    rows_by_text = defaultdict(list)
    for row in sorted(ROWS, key=by_id):
        rows_by_text[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row)
    return rows_by_text


@pytest.mark.parametrize(("fan_in", "n_rounds"), [(2, 3), (4, 2), (8, 1)])
def test_finds_duplicate_groups_for_any_fan_in_without_python_udfs(
    spark, fan_in, n_rounds
):
    report_df = find_exact_duplicates(
        make_documents_df(spark, ROWS).repartition(11), fan_in
    )
    expected = Counter(
        (
            doc_id,
            rows[0][0],
            len(rows),
            doc_id == rows[0][0],
            sha256(text.encode()).hexdigest(),
        )
        for text, rows in expected_groups().items()
        for doc_id, _ in rows
    )
    plan = executed_plan(report_df)
    assert Counter(map(tuple, report_df.collect())) == expected
    assert plan.count("Exchange shufflepartitionidpassthrough") == n_rounds
    assert "Python" not in plan


def test_keeps_one_row_per_text_with_all_columns(spark):
    deduped_df = drop_exact_duplicates(make_documents_df(spark, ROWS))
    assert Counter(collect_sorted(deduped_df)) == Counter(
        (*g[0], *CONFLICTING_COLUMNS) for g in expected_groups().values()
    )


def test_digest_collision_does_not_merge_distinct_texts(spark):
    schema = "origin int, digest binary, n_bytes int, checksum int, keeper int, group_size int"
    entries = [(5, 1, 10, 1), (5, 1, 7, 2), (5, 2, 3, 1), (6, 1, 4, 1)]
    runs = [(origin, b"same", *entry) for origin, entry in enumerate(entries)]
    merged_df = merge_runs(make_df(spark, runs, schema), n_partitions=4, fan_in=2)
    assert collect_sorted(merged_df, "keeper", "group_size") == [(3, 1), (4, 1), (7, 3)]
