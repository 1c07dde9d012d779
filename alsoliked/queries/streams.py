"""Run the streaming jobs over archived input and return their final state.

The input is replayed into a landing directory in several batches. After each batch the job resumes
from its checkpoint, processes the available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alsoliked.plans.options import Options
from alsoliked.plans.rating_table import current_ratings
from alsoliked.plans.similarity_table import stored_similarities
from alsoliked.queries import inputs
from alsoliked.sources.lines import stream_lines, write_lines
from alsoliked.sources.replay import split_into_batches
from alsoliked.sources.scratch import scratch_path
from alsoliked.sources.store import Snapshot, TableStore
from alsoliked.sources.tables import read_table, stream_feed
from alsoliked.streaming.batches import await_all
from alsoliked.streaming.monitoring import (
    daily_prediction_error,
    monitor_prediction_error,
)
from alsoliked.streaming.preferences import ingest_preferences, ingested_preferences
from alsoliked.streaming.ratings import track_ratings, track_similarities
from alsoliked.streaming.recommendations import (
    live_recommendations,
    refresh_recommendations,
)
from alsoliked.streaming.trending import TRENDING, track_trending_items

MONITORED_MODEL = Options(
    "tanimoto", sample_size=None, n_neighbors=50, max_preferences=None
)


def stream_ingest_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest arriving files into a validated preference table."""
    landing_dir = scratch_path(spark, "inbox")
    store = inputs.create_temp_store(spark, "state")
    lines = read_table(spark, data_dir, "preference_lines")
    for batch in split_into_batches(lines, F.col("line_id"), inputs.N_FEED_BATCHES):
        write_lines(batch, landing_dir, append=True)
        ingest_preferences(stream_lines(spark, landing_dir), store).awaitTermination()
    return ingested_preferences(store.snapshot())


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's current ratings, handling late events, duplicates and withdrawals."""
    return current_ratings(
        _replay_feed(spark, data_dir, lambda *args: [track_ratings(*args)])
    )


def stream_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the ten most rated items in each seven-day sliding window."""
    late_dir = scratch_path(spark, "late")
    snapshot = _replay_feed(
        spark, data_dir, lambda *args: track_trending_items(*args, late_dir)
    )
    return snapshot.read(TRENDING)


def stream_item_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain item similarities as ratings arrive, change and are withdrawn."""
    snapshot = _replay_feed(spark, data_dir, lambda *args: [track_similarities(*args)])
    return stored_similarities(snapshot)


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh active users' recommendations as their events arrive, using a fixed model."""
    model = inputs.model(spark, data_dir)
    snapshot = _replay_feed(
        spark, data_dir, lambda *args: [refresh_recommendations(*args, model)]
    )
    return live_recommendations(snapshot)


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor a fixed model's daily error and coverage on incoming ratings."""
    model = inputs.model(spark, data_dir, MONITORED_MODEL)
    snapshot = _replay_feed(
        spark, data_dir, lambda *args: [monitor_prediction_error(*args, model)]
    )
    return daily_prediction_error(snapshot)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[DataFrame, TableStore], list[StreamingQuery]],
) -> Snapshot:
    landing_dir = scratch_path(spark, "inbox")
    store = inputs.create_temp_store(spark, "state")
    for batch in inputs.load_feed_batches(spark, data_dir):
        batch.write.mode("append").parquet(landing_dir)
        await_all(start(stream_feed(spark, landing_dir), store))
    return store.snapshot()
