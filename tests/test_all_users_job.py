"""Tests for the phases and outputs of the all-users job."""

from dataclasses import replace

import pytest

from alsoliked.plans import all_users
from alsoliked.plans.all_users import AllUsersJob, PhaseError
from alsoliked.plans.options import Options
from alsoliked.sources.rule_files import RuleFiles
from alsoliked.sources.store import TableStore, Transaction
from tests.support import collect_sorted, read_output_lines

COOCCURRENCE_OPTIONS = Options(
    "cooccurrence", boolean=True, sample_size=None, max_preferences=None
)
EXPECTED_LINES = [
    "1\t[30:6.000000,50:4.000000]",
    "2\t[40:7.000000]",
    "3\t[20:6.000000,50:4.000000]",
    "4\t[10:7.000000]",
    "5\t[10:2.000000,20:2.000000,40:2.000000,50:2.000000]",
]


@pytest.mark.parametrize(
    "invalid",
    [
        {"measure": "nearness"},
        {"n_neighbors": 0},
        {"n_neighbors": None},
        {"min_preferences": -1},
        {"n_recommendations": 2.5},
        {"threshold": float("nan")},
    ],
)
def test_rejects_invalid_options(invalid):
    with pytest.raises(ValueError):
        replace(COOCCURRENCE_OPTIONS, **invalid)


def test_allow_list_and_user_file_are_mutually_exclusive():
    with pytest.raises(ValueError, match="allow list"):
        RuleFiles(users="users", allowed="pairs")


def test_job_resumes_after_partial_runs_and_failures(
    spark, example, tmp_path, monkeypatch
):
    work_dir = str(tmp_path / "work")
    output = tmp_path / "lists"
    AllUsersJob(COOCCURRENCE_OPTIONS, example, work=work_dir).run(spark, last="prepare")
    job = AllUsersJob(COOCCURRENCE_OPTIONS, output=str(output), work=work_dir)
    with pytest.raises(PhaseError, match="no similarity output"):
        job.run(spark, first="multiply")

    def simulate_crash(*args):
        raise OSError("power cut")

    original_replace = Transaction.replace
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            Transaction,
            "replace",
            lambda *args: simulate_crash(original_replace(*args)),
        )
        job.run(spark)
    assert "neighbors" not in TableStore(spark, work_dir).snapshot()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(all_users.LIST_WRITERS, "text", simulate_crash)
        job.run(spark)
    assert TableStore(spark, work_dir).version() == 4 and not output.exists()

    tables = job.run(spark)
    assert TableStore(spark, work_dir).version() == 4
    assert set(tables) == {"ratings", "neighbors", "nominations", "recommendations"}
    assert tables.properties["n_users"] == 6
    assert sorted(read_output_lines(output)) == EXPECTED_LINES

    with pytest.raises(PhaseError, match="other settings"):
        replace(job, options=replace(COOCCURRENCE_OPTIONS, n_neighbors=1)).run(spark)


def test_fails_fast_if_output_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        AllUsersJob(COOCCURRENCE_OPTIONS, "no such input", str(tmp_path)).run(spark)


def test_min_preferences_excludes_users_from_training_and_output(spark, example):
    tables = AllUsersJob(replace(COOCCURRENCE_OPTIONS, min_preferences=4), example).run(
        spark
    )
    assert collect_sorted(
        tables.read("recommendations"), "user_id", "item_id", "score"
    ) == [
        (2, 40, 3),
        (4, 10, 3),
    ]


def test_saved_nominations_do_not_duplicate_neighbor_lists(spark, example, tmp_path):
    tables = AllUsersJob(COOCCURRENCE_OPTIONS, example, work=str(tmp_path)).run(
        spark, last="multiply"
    )
    saved_neighbors = tables.read("nominations").selectExpr("explode(neighbor_id)")
    assert collect_sorted(saved_neighbors) == collect_sorted(
        tables.read("neighbors"), "neighbor_id"
    )
