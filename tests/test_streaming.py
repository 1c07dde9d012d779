"""Tests that streaming output is unaffected by arrival order, batch boundaries and crashes."""

import random
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from alsoliked.queries import inputs, streams_sql
from alsoliked.queries.streams import MONITORED_MODEL
from alsoliked.sources import files
from alsoliked.sources.lines import stream_lines
from alsoliked.sources.ratings import INVALID_LINES
from alsoliked.sources.tables import FEED_SCHEMA, stream_feed
from alsoliked.streaming.batches import await_all
from alsoliked.streaming.monitoring import (
    daily_prediction_error,
    monitor_prediction_error,
)
from alsoliked.streaming.preferences import PREFERENCE_TABLE, ingest_preferences
from alsoliked.streaming.recommendations import (
    live_recommendations,
    refresh_recommendations,
)
from alsoliked.streaming.trending import TRENDING, track_trending_items
from tests.samples import make_event, edge_case_tables, write_tables
from tests.support import (
    assert_same_table,
    make_df,
    collect_as_dict,
    run_sql,
    collect_sorted,
    write_files,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), edge_case_tables())


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Run a stream that fails after the table commit but before Spark checkpoints the batch."""
    commit = files.write_text

    def commit_and_fail(*args):
        commit(*args)
        raise OSError("power cut")

    def run(start_queries):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "write_text", commit_and_fail)
            await_all(start_queries())

    return run


@pytest.fixture
def replay(spark, tmp_path, crash_after_commit):
    """Replay the edge-case feed out of order in two batches, with a crash in between."""

    def run(start_queries):
        feed = edge_case_tables()["rating_feed"]
        input_dir = str(tmp_path / "inbox")
        random.Random(4).shuffle(feed)
        make_df(spark, feed[:140], FEED_SCHEMA).write.parquet(input_dir)
        crash_after_commit(lambda: start_queries(stream_feed(spark, input_dir)))
        make_df(spark, feed[140:], FEED_SCHEMA).write.mode("append").parquet(input_dir)
        await_all(start_queries(stream_feed(spark, input_dir)))

    return run


def assert_matches_sql(df, data_dir, sql):
    assert_same_table(df.toArrow(), run_sql(data_dir, sql))


def test_each_file_is_ingested_exactly_once(spark, store, tmp_path, crash_after_commit):
    def start_queries():
        return [
            ingest_preferences(stream_lines(spark, input_dir, files_per_batch=1), store)
        ]

    input_dir = write_files(tmp_path / "inbox", {"a": "1,10,3\n1,10,3\nbroken\n"})
    crash_after_commit(start_queries)
    write_files(
        tmp_path / "inbox", {"b": "\ufeff1,10,5\n1,10,2\n", "c": "1\t20\n\ufeff1,10,5"}
    )
    await_all(start_queries())
    assert collect_sorted(store.read(PREFERENCE_TABLE)) == [
        (1, 10, 3.0, 3),
        (1, 20, 1.0, 1),
    ]
    bom_rows = [(name, "\ufeff1,10,5", "bad_id") for name in "bc"]
    assert collect_sorted(store.read(INVALID_LINES)) == [
        ("a", "broken", "short"),
        *bom_rows,
    ]


def test_running_stream_picks_up_new_files(spark, store, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    query = ingest_preferences(
        stream_lines(spark, input_dir), store, interval="1 second"
    )
    try:
        write_files(tmp_path / "outbox", {"a": "1,10,3\n"})
        (tmp_path / "outbox" / "a").rename(tmp_path / "inbox" / "a")
        deadline = time.monotonic() + 120
        while store.version() == 0 and query.isActive and time.monotonic() < deadline:
            time.sleep(0.2)
        assert query.isActive and collect_sorted(store.read(PREFERENCE_TABLE)) == [
            (1, 10, 3.0, 1)
        ]
    finally:
        query.stop()


def test_trending_items_and_late_events_match_sql(
    spark, replay, store, folder, tmp_path
):
    late_events_dir = str(tmp_path / "late")
    replay(lambda events: track_trending_items(events, store, late_events_dir))
    assert_matches_sql(store.read(TRENDING), folder, streams_sql.TRENDING_ITEMS)
    assert_matches_sql(
        spark.read.parquet(late_events_dir).select("event_id"),
        folder,
        """SELECT event_id FROM rating_feed
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
             AND received_at > rated_at + INTERVAL 72 HOURS""",
    )


def test_watermark_finalizes_old_weekly_windows(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    late_events_dir = str(tmp_path / "late")
    for batch in (
        [make_event(1, 1, 10, 4.0, 0), make_event(2, 1, 20, 4.0, 2400)],
        [make_event(3, 2, 10, 4.0, 0)],
    ):
        make_df(spark, batch, FEED_SCHEMA).write.mode("append").parquet(input_dir)
        await_all(
            track_trending_items(
                stream_feed(spark, input_dir),
                store,
                late_events_dir,
                watermark="14 days",
            )
        )
    assert (
        collect_as_dict(store.read(TRENDING), "week_start", "n_ratings")[
            date(2024, 1, 1)
        ]
        == 1
    )


def test_live_recommendations_match_sql(spark, replay, store, folder):
    model = inputs.model(spark, folder)
    replay(lambda events: [refresh_recommendations(events, store, model)])
    assert_matches_sql(
        live_recommendations(store.snapshot()), folder, streams_sql.LIVE_RECOMMENDATIONS
    )


def test_daily_prediction_error_matches_sql(spark, replay, store, folder):
    model = inputs.model(spark, folder, MONITORED_MODEL)
    replay(lambda events: [monitor_prediction_error(events, store, model)])
    assert_matches_sql(
        daily_prediction_error(store.snapshot()), folder, streams_sql.DAILY_ERROR
    )
    assert any(
        Path(store.path).rglob("*.changelog")
    ), "the event ids are not in RocksDB"
