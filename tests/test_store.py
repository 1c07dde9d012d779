"""Tests for the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from alsoliked import joins
from alsoliked.sources import store as store_module
from alsoliked.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from alsoliked.sources.store import MissingTableError
from tests.support import executed_plan, make_df, collect_as_dict


def upsert(store, rows):
    with store.transaction() as txn:
        changes = make_df(store.spark, rows, "k int, v string")
        txn.upsert("t", changes, ["k"], delete_where=F.col("v").isNull())


def test_upserts_insert_update_delete_and_compact(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    expected = {}
    for batch in (
        {1: "a", 2: "b", 3: "c", 9: None},
        {1: "A", 2: None},
        {1: None, 4: "d"},
        {2: "back", 8: None},
        {4: "D"},
        {3: None},
    ):
        upsert(store, batch.items())
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert collect_as_dict(store.read("t")) == expected
    assert len(store.snapshot().folders("t")) == 3

    store.compact()
    assert collect_as_dict(store.read("t")) == expected
    assert len(store.snapshot().folders("t")) == 1


def test_many_batches_avoid_base_table_shuffle_and_keep_manifest_bounded(
    store, monkeypatch, configured
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    expected = dict.fromkeys(range(2000), "base")
    upsert(store, expected.items())
    (base_folder,) = store.snapshot().folders("t")
    for batch_id in range(40):
        batch = {
            7 * batch_id + n: f"batch {batch_id}" if n else None for n in range(10)
        }
        upsert(store, batch.items())
        expected |= batch
        with store.transaction() as txn:
            txn.append("log", store.spark.range(batch_id, batch_id + 1))
            assert max(len(txn.folders(name)) for name in txn) <= 12
        if batch_id % 13 == 0:
            keys = [0, 1, 7, 7 * batch_id, 7 * batch_id + 1, 1999]
            with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
                matched_df = txn.pick("t", make_df(store.spark, zip(keys), "k int"))
                assert "SortMergeJoin" not in executed_plan(matched_df)
            assert collect_as_dict(matched_df) == {
                key: expected[key] for key in keys if expected[key]
            }

    assert store.snapshot().folders("t")[0] == base_folder
    assert collect_as_dict(store.read("t")) == {
        key: value for key, value in expected.items() if value
    }
    assert sorted(row.id for row in store.read("log").collect()) == list(range(40))


def test_upsert_rejects_schema_mismatch(store):
    upsert(store, [(1, "a")])
    with pytest.raises(ValueError, match="k:bigint"), store.transaction() as txn:
        txn.upsert("t", make_df(store.spark, [(1, "b")], "k bigint, v string"), ["k"])


def test_failed_transaction_is_not_committed(store):
    upsert(store, [(1, "a")])
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace("t", make_df(store.spark, [(2, "b")], "k int, v string"))
        txn.properties["note"] = 1 / 0
    assert collect_as_dict(store.read("t")) == {1: "a"}
    assert store.version() == 1
    assert len(store.unused_folders()) == 1


def test_snapshot_is_isolated_from_later_commits(store):
    upsert(store, [(1, "a")])
    snapshot = store.snapshot()
    store.replace("t", make_df(store.spark, [(2, "b")], "k int, v string"))
    assert collect_as_dict(snapshot.read("t")) == {1: "a"}


def test_write_conflict_rejects_later_commit(store):
    with pytest.raises(FileExistsError), store.transaction():
        upsert(store, [(1, "a")])
    assert collect_as_dict(store.read("t")) == {1: "a"}


def test_resolves_latest_version(store):
    for version in range(1, 20):
        with store.transaction() as txn:
            txn.properties["number"] = version
        assert store.version() == store.snapshot().properties["number"] == version


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="'t'"):
        store.read("t")


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        part_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert (
            part_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and part_file.exists()
        )
    assert not part_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
