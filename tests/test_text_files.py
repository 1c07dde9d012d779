"""Tests for reading, validating, reformatting and writing text. All invalid lines are synthetic."""

import gzip
import math
import re
from dataclasses import replace
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from alsoliked.operators.prepare import clean_ratings
from alsoliked.operators.profile import line_status_counts
from alsoliked.plans.loading import (
    index_ratings,
    load_ratings,
    prepare_matrix,
    reformat_exports,
)
from alsoliked.sources.lines import read_lines, write_lines
from alsoliked.sources.ratings import (
    CSV,
    INVALID_LINES,
    PIPE,
    PREFERENCES,
    InvalidLineError,
    Layout,
    invalid_lines,
    parse_lines,
    valid_ratings,
)
from alsoliked.sources.rule_files import INVALID_RULES, RuleFiles
from tests.support import (
    make_df,
    collect_as_dict,
    collect_sorted,
    write_files,
    read_output_lines,
)


def parse_text_lines(spark, lines, layout):
    lines_df = make_df(
        spark, [("f", line) for line in lines], "file_name string, line string"
    )
    return parse_lines(lines_df, layout)


def test_assigns_first_matching_line_status(spark):
    statuses = {
        "": "blank",
        "  ": "blank",
        "userId": "header",
        " userId ,1,2": "header",
        "userid,1,2": "bad_id",
        "1,2": "short",
        "x,2,y": "bad_id",
        "9223372036854775808,2,3": "bad_id",
        "1,2,": "bad_rating",
        "1,2,NaN": "bad_rating",
        "1,2,1e999": "bad_rating",
        "1,2,3f": "bad_rating",
        "1,2,3\r": "bad_rating",
        ' -01 ,+2, 4.0e0 ,"a,b"': "valid",
    }
    assert (
        collect_as_dict(parse_text_lines(spark, statuses, CSV), "line", "status")
        == statuses
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("019+-.e x", max_size=5), min_size=150, max_size=150))
def test_ratings_parse_like_python_floats(spark, fields):
    expected = {}
    for item, field in enumerate(fields):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", field):
            if math.isfinite(float(field)):
                expected[item] = float(field)
    lines = [f"1,{item},{field}" for item, field in enumerate(fields)]
    assert (
        collect_as_dict(
            valid_ratings(parse_text_lines(spark, lines, CSV)), "item_id", "rating"
        )
        == expected
    )


def test_preference_value_is_optional_and_ignored_for_boolean_data(spark):
    lines = ["1,10", "1\t20\t", "1,30\t2.5", "1,40,n/a", "1"]
    numeric_ratings = valid_ratings(parse_text_lines(spark, lines, PREFERENCES))
    assert collect_as_dict(numeric_ratings, "item_id", "rating") == {
        10: 1,
        20: 1,
        30: 2.5,
    }
    boolean_ratings = valid_ratings(
        parse_text_lines(spark, lines, PREFERENCES.without_ratings())
    )
    assert collect_as_dict(boolean_ratings, "item_id", "rating") == {
        10: 1,
        20: 1,
        30: 1,
        40: 1,
    }


@pytest.mark.parametrize(
    "layout",
    [
        CSV,
        PIPE,
        PREFERENCES,
        PREFERENCES.without_ratings(),
        replace(PREFERENCES, crlf=True),
        Layout((",", ".")),
        Layout(padding="1"),
    ],
)
def test_validation_fast_path_does_not_miss_invalid_lines(spark, layout):
    fields = ["", " ", "1", "2.5", "1.2.3", "x", "9" * 19, "9" * 400, "1\r", "\ufeff1"]
    lines = [
        sep.join(x) for sep in ",\t|" for n in (2, 3) for x in product(fields, repeat=n)
    ]
    parsed_df = parse_text_lines(spark, [*lines, "1,1,1,x", "1,1,x,1"], layout)
    expected = collect_sorted(parsed_df.where("status != 'valid'"), "line", "status")
    actual = invalid_lines(parsed_df.select("file_name", "line"), layout)
    assert collect_sorted(actual, "line", "reason") == expected


def test_string_ids_are_preserved_verbatim(spark):
    lines = ["a |01| 3 ", "userId|x,y|4", "|b|3", "a||3"]
    ratings = valid_ratings(parse_text_lines(spark, lines, PIPE))
    assert collect_sorted(ratings) == [("a ", "01", 3), ("userId", "x,y", 4)]


def test_lines_are_loaded_or_quarantined_and_rerun_overwrites_both_tables(
    store, tmp_path
):
    source = write_files(tmp_path / "in", {"a b+.csv": "1,10,3\n1,10,5\n\n1,x,2\n"})
    assert collect_sorted(load_ratings(source, store)) == [(1, 10, 5.0, 2)]
    assert collect_sorted(store.read(INVALID_LINES)) == [
        ("a b+.csv", "", "blank"),
        ("a b+.csv", "1,x,2", "bad_id"),
    ]

    with pytest.raises(InvalidLineError, match=r"a b\+\.csv"):
        load_ratings(source, store, strict=True)

    load_ratings(write_files(tmp_path / "next", {"b.csv": "2,20,1"}), store)
    assert collect_sorted(store.read("ratings")) == [(2, 20, 1.0, 1)]
    assert store.read(INVALID_LINES).isEmpty()


def test_duplicate_rating_policies(spark):
    raw_ratings = make_df(
        spark, [(1, 10, 3.0), (1, 10, 5.0), (1, 10, math.nan), (None, 10, 1.0)]
    )
    assert collect_sorted(clean_ratings(raw_ratings, "mean")) == [(1, 10, 4.0)]
    with pytest.raises(Exception, match="user 1 gave item 10 different ratings"):
        clean_ratings(raw_ratings, "error").collect()
    with pytest.raises(ValueError, match="repeat policy"):
        clean_ratings(raw_ratings, "median")


def test_id_indexing_uses_code_point_order_and_literal_separator(store, tmp_path):
    text = "b.*i.*1\nB.*i.*2\n\U0001f600.*i.*3\n\uff5a.*j.*4\n"
    index_ratings(write_files(tmp_path / "in", {"f": text}), store, separator=".*")
    assert collect_as_dict(store.read("user_index")) == {
        "B": 0,
        "b": 1,
        "\uff5a": 2,
        "\U0001f600": 3,
    }
    assert collect_as_dict(store.read("item_index")) == {"i": 0, "j": 1}


def test_matrix_is_stored_as_user_and_item_vectors(store, tmp_path):
    source = write_files(
        tmp_path / "in", {"f": "1,20,3\n1,10\n2,10,4\n2,30,2\n3,40,5\n"}
    )
    prepare_matrix(source, store, min_preferences=2)
    assert collect_as_dict(store.read("user_vectors"), "user_id", "item_ids") == {
        1: [10, 20],
        2: [10, 30],
    }
    ratings_by_item = collect_as_dict(
        store.read("item_vectors"), "item_id", "user_ratings"
    )
    assert ratings_by_item == {10: [1, 4], 20: [3], 30: [2]}
    assert store.snapshot().properties["n_users"] == 2


def test_reformatting_drops_only_exact_header_matches(spark, tmp_path):
    text = '\ufeffuserId;x\n1;;20;3.0;;\r\nuserId;x\nuserid;x\n\n7;"a;b";1\u00a0\n'
    source = write_files(tmp_path / "in", {"e.csv": text})
    output = str(tmp_path / "out")
    reformat_exports(spark, source, output, ";+")
    expected = ["\ufeffuserId\tx", "1\t20\t3.0", "userid\tx", "", '7\t"a\tb"\t1\u00a0']
    assert sorted(read_output_lines(output)) == sorted(expected)
    with pytest.raises(FileExistsError):
        reformat_exports(spark, source, output)


def test_leading_bom_is_preserved_when_files_are_split(spark, configured, tmp_path):
    body = "\n".join(f"line {line_no}" for line_no in range(60))
    contents = {"marked": f"\ufeff{body}\n", "unended": f"\ufeff{body}", "plain": body}
    source = write_files(tmp_path, contents)
    with configured({"spark.sql.files.maxPartitionBytes": "100"}):
        lines = collect_sorted(read_lines(spark, source))
    assert lines == sorted(
        (name, line) for name in contents for line in contents[name].splitlines()
    )


@pytest.mark.parametrize("position", range(3))
def test_loader_and_audit_reject_bom_line_at_any_position(
    spark, store, tmp_path, position
):
    lines = ["1,10,4", "1,20,3"]
    lines.insert(position, "\ufeff1,10,4")
    source = write_files(tmp_path / "in", {"f": "\n".join(lines)})
    assert collect_sorted(load_ratings(source, store)) == [
        (1, 10, 4.0, 1),
        (1, 20, 3.0, 1),
    ]
    assert collect_sorted(store.read(INVALID_LINES)) == [
        ("f", "\ufeff1,10,4", "bad_id")
    ]
    status_counts = line_status_counts(parse_lines(read_lines(spark, source), CSV))
    assert collect_as_dict(status_counts, "status", "n_lines") == {
        "valid": 2,
        "bad_id": 1,
    }


def test_reads_plain_files_alongside_part_file_directories(spark, tmp_path):
    written_rows = [("", "nameless"), ("a.csv", "one"), ("b +%41=:é/.csv", "\ufefftwo")]
    write_lines(
        make_df(spark, written_rows, "file_name string, line string"),
        str(tmp_path / "mixed"),
    )
    source = write_files(tmp_path / "mixed", {"c%.csv": "ten\nzwölf\n"})
    assert collect_sorted(read_lines(spark, source)) == [
        *written_rows,
        ("c%.csv", "ten"),
        ("c%.csv", "zwölf"),
    ]


def test_reads_compressed_files_in_subdirectories(spark, tmp_path):
    (tmp_path / "january").mkdir()
    (tmp_path / "january" / "r.csv.gz").write_bytes(gzip.compress(b"1,2,3\n"))
    assert collect_sorted(read_lines(spark, str(tmp_path))) == [("r.csv.gz", "1,2,3")]


def test_invalid_rule_raises_or_is_quarantined(spark, store, tmp_path):
    rule_files = RuleFiles(
        denied=write_files(tmp_path / "deny", {"d": "1,10\r\n\n2,\n"})
    )
    with pytest.raises(InvalidLineError):
        rule_files.read(spark)
    assert collect_sorted(rule_files.read(spark, store).denied) == [(1, 10)]
    assert collect_sorted(store.read(INVALID_RULES), "list_name", "line") == [
        ("denied", "2,")
    ]
