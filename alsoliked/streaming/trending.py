"""The most-rated items per 7-day sliding window, used as a fallback for cold-start users."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alsoliked.functions.dates import utc_date
from alsoliked.operators.changes import additions
from alsoliked.operators.groups import top_per_group
from alsoliked.operators.prepare import is_valid_rating
from alsoliked.sources.store import TableStore, Transaction
from alsoliked.streaming.batches import apply_batches, deduplicate_events, stream_writer

TRENDING = "trending"


def track_trending_items(
    events_df: DataFrame,
    store: TableStore,
    late_path: str,
    interval: str | None = None,
    *,
    n_items: int = 10,
    max_delay: timedelta = timedelta(hours=72),
    watermark: str | None = None,
) -> list[StreamingQuery]:
    """Maintain the top items for the 7-day windows starting at each UTC midnight.

    A second query writes ratings received more than ``max_delay`` after their event time to Parquet
    under ``late_path``. Lateness depends only on an event's own timestamps, not on arrival order,
    so the result is independent of micro-batch boundaries. For ``watermark``, see
    ``deduplicate_events``; it also finalizes old windows.
    """
    ratings_df = additions(events_df).where(
        is_valid_rating() & F.col("rated_at").isNotNull()
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("rated_at")
    is_late = delay_micros > max_delay // timedelta(microseconds=1)
    counts_df = (
        deduplicate_events(ratings_df.where(~is_late), "rated_at", watermark)
        .groupBy(F.window("rated_at", "7 days", "1 day"), "item_id")
        .agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
        .select(
            utc_date("window.start").alias("week_start"),
            "item_id",
            "n_ratings",
            "mean_rating",
        )
    )

    def rerank(tables: Transaction, candidates_df: DataFrame) -> None:
        # Counts only increase, so ranking a window's previous top N and its updated items suffices.
        if TRENDING in tables:
            previous_top_df = tables.pick(
                TRENDING, candidates_df.select("week_start")
            ).drop("rank")
            unchanged_df = previous_top_df.join(
                candidates_df, ["week_start", "item_id"], "left_anti"
            )
            candidates_df = candidates_df.unionByName(unchanged_df)
        ranked_df = top_per_group(
            candidates_df, "week_start", [F.desc("n_ratings"), "item_id"], n_items
        )
        columns = ("week_start", "item_id", "rank", "n_ratings", "mean_rating")
        tables.upsert(TRENDING, ranked_df.select(*columns), ["week_start", "rank"])

    late_writer = stream_writer(
        ratings_df.where(is_late), store, "late_events", interval
    ).format("parquet")
    return [
        apply_batches(counts_df, store, TRENDING, rerank, interval),
        late_writer.start(late_path),
    ]
