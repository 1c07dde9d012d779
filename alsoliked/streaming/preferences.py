"""Streaming ingestion of text files into a validated preference table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alsoliked.operators.prepare import PAIR, clean_ratings_with_counts
from alsoliked.sources.lines import restore_byte_order_marks
from alsoliked.sources.ratings import (
    INVALID_LINES,
    PREFERENCES,
    Layout,
    invalid_lines,
    parse_lines,
    valid_ratings,
)
from alsoliked.sources.scratch import materialize
from alsoliked.sources.store import Snapshot, TableStore, Transaction
from alsoliked.streaming.batches import apply_batches

PREFERENCE_TABLE = "preferences"


def ingest_preferences(
    lines_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
    layout: Layout = PREFERENCES,
) -> StreamingQuery:
    """Upsert the max ``rating`` and total ``n_lines`` per user-item pair; quarantine invalid lines.

    ``lines_df`` is the output of ``stream_lines``.
    """
    return apply_batches(
        lines_df, store, "ingest", partial(_ingest, layout=layout), interval
    )


def ingested_preferences(tables: Snapshot) -> DataFrame:
    """Return the preference table, or an empty DataFrame if no file has been ingested yet."""
    if PREFERENCE_TABLE in tables:
        return tables.read(PREFERENCE_TABLE)
    schema = "user_id bigint, item_id bigint, rating double, n_lines bigint"
    return tables.spark.createDataFrame([], schema)


def _ingest(tables: Transaction, scanned: DataFrame, layout: Layout) -> None:
    lines_df = restore_byte_order_marks(scanned)
    tables.append(INVALID_LINES, invalid_lines(lines_df, layout))
    updates_df = clean_ratings_with_counts(valid_ratings(parse_lines(lines_df, layout)))
    if PREFERENCE_TABLE in tables:
        updates_df = materialize(updates_df)
        existing_df = tables.pick(PREFERENCE_TABLE, updates_df.select(*PAIR))
        updates_df = (
            updates_df.unionByName(existing_df)
            .groupBy(*PAIR)
            .agg(F.max("rating").alias("rating"), F.sum("n_lines").alias("n_lines"))
        )
    tables.upsert(PREFERENCE_TABLE, updates_df, PAIR)
