"""Maintain current ratings and item similarities from a stream of rating events.

Arbitrarily late events are accepted, so the state cannot expire. It is therefore persisted in the
store's tables, where other jobs can read it, rather than held in executor memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from alsoliked.plans.similarity_table import apply_events, refresh_similarity_table
from alsoliked.sources.store import TableStore
from alsoliked.streaming.batches import apply_batches


def track_ratings(
    events_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the rating table; read it with ``current_ratings``."""
    return apply_batches(events_df, store, "ratings", apply_events, interval)


def track_similarities(
    events_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Update ratings and item similarities; read the latter with ``stored_similarities``."""
    return apply_batches(
        events_df, store, "similarities", refresh_similarity_table, interval
    )
