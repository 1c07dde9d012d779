"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from alsoliked.cli import main
from alsoliked.queries.catalog import named_queries
from alsoliked.sources.sinks import read_lists_sequence_file
from alsoliked.sources.store import TableStore
from alsoliked.sources.tables import FEED_SCHEMA
from tests.samples import WORKED_EXAMPLE, make_event
from tests.support import (
    data_folder,
    make_df,
    collect_as_dict,
    collect_sorted,
    write_files,
    read_output_lines,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its stdout. ``@name`` expands to a path under ``tmp_path``."""
    for name, separator in (("csv", ","), ("dat", "::"), ("pipe", "|")):
        text = "".join(separator.join(map(str, row)) + "\n" for row in WORKED_EXAMPLE)
        write_files(tmp_path / name, {f"ratings.{name}": text})

    def run_command(command):
        main(
            [
                str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_recommend_from_raw_exports_with_rules(spark, run, tmp_path):
    write_files(tmp_path, {"users": "1\n3\n", "denied": "1,30\n"})
    run(
        "recommend --input @dat --raw-exports --output @lists --output-format sequencefile"
        " --similarity-output @matrix --measure sql:support --boolean --threshold 2"
        " --sample-size all --n-recommendations 1 --users @users --denied @denied"
    )
    recommendations = read_lists_sequence_file(spark, str(tmp_path / "lists"))
    assert collect_sorted(recommendations) == [
        (1, 1, "[50:2.000000]"),
        (3, 1, "[20:6.000000]"),
    ]
    matrix_lines = read_output_lines(tmp_path / "matrix")
    assert len(matrix_lines) == 8 and "10\t20\t2.0" in matrix_lines


def test_windows_input_with_string_ids_matches_unix_input(run, tmp_path):
    text = "".join(
        f"u{user}|item {item}|{rating}\n" for user, item, rating in WORKED_EXAMPLE
    )
    write_files(
        tmp_path, {"unix": text, "windows": "\ufeff" + text.replace("\n", "\r\n")}
    )
    options = "--layout pipe --measure cooccurrence --n-recommendations 1"
    run(f"recommend --input @unix --output @plain {options}")
    run(f"recommend --input @windows --crlf --output @converted {options}")
    lines = sorted(read_output_lines(tmp_path / "converted"))
    assert (
        lines == sorted(read_output_lines(tmp_path / "plain"))
        and "u5\t[item 10:4.000000]" in lines
    )


@pytest.mark.parametrize(
    "options",
    [
        "",
        "--measure nearness",
        "--measure no.such:function",
        "--measure cosine --n-neighbors 0",
        "--measure cosine --allowed @a --items @b",
        "--measure cosine --work @work --first-phase multiply",
        "--measure cosine --first-phase recommend --last-phase prepare",
        "--measure cosine --input @pipe",
        "--measure cosine --input @pipe --layout pipe --users @users",
    ],
)
def test_invalid_arguments_exit_with_error_code(run, tmp_path, options):
    with pytest.raises(SystemExit) as exc_info:
        run(f"recommend --input @csv --output @lists {options}")
    assert exc_info.value.code == 2 and not (tmp_path / "lists").exists()


def test_cosine_job_with_and_without_user(spark, run, tmp_path):
    stdout_lines = run("cosine --input @csv --output @best --user 5").splitlines()
    assert (
        stdout_lines == read_output_lines(tmp_path / "best") == ["(4.0,10)", "(4.0,20)"]
    )
    run("cosine --input @csv --output @pairs")
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == 10


def test_format_split_and_evaluate(run, tmp_path):
    run("format --input @pipe --output @tabs --delimiter | --literal")
    run("split --input @tabs --output @split --test-share 0.3")
    expected = [f"{user}|{item}|{rating}" for user, item, rating in WORKED_EXAMPLE]
    assert sorted(read_output_lines(tmp_path / "split")) == expected
    write_files(tmp_path, {"test": "1|30|4.5\n1|50|2\n3|20|3\n6|10|4\n"})
    stdout = run("evaluate --train @pipe --test @test")
    assert stdout.startswith("mae=0.95359") and stdout.endswith("n_matched=3\n")


def test_loading_commands(run):
    assert "short" in run("audit --input @pipe")
    run("load --input @csv --store @loaded --strict")
    assert "n_lines" in run("show --store @loaded ratings")
    assert "n_co_ratings" in run(
        f"query history_cap_cost --data {data_folder('sf0.001')}"
    )


def test_train_and_publish(spark, run, tmp_path):
    write_files(tmp_path, {"new": "9,50\n"})
    measure = "alsoliked.functions.measures:confidence"
    run(
        f"train --input @csv --model @model --measure {measure} --boolean --n-recommendations 2"
    )
    run("publish --model @model --store @serving --input @new")
    recommendations = TableStore(spark, str(tmp_path / "serving")).read("lists")
    assert collect_sorted(recommendations) == [(9, 20, 1), (9, 30, 2)]
    settings = (
        TableStore(spark, str(tmp_path / "model")).snapshot().properties["settings"]
    )
    assert settings["sample_size"] is settings["max_preferences"] is None


def test_seed_merge_stream_and_erase(spark, run, store, tmp_path):
    for name, event in (
        ("batch", make_event(1, 6, 10, 2.0, 1)),
        ("inbox", make_event(2, 5, 60, 2.0, 1)),
    ):
        make_df(spark, [event], FEED_SCHEMA).write.parquet(str(tmp_path / name))
    write_files(tmp_path, {"leavers": "1\n2\n3\n4\n"})
    run("seed --input @csv --store @store --similarities")
    run("merge --input @batch --store @store")
    run("stream ratings --input @inbox --store @store")
    assert (
        run("erase --users @leavers --store @store").split() == store.unused_folders()
    )
    support_by_pair = collect_as_dict(
        store.read("similarities"), "item_a", "item_b", "support"
    )
    assert support_by_pair == {(10, 60): 1, (30, 60): 1}


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    for name, query in named_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in docs
