"""Exactly-once micro-batch writes to a table store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from alsoliked.sources.scratch import materialize, scratch_scope
from alsoliked.sources.store import TableStore, Transaction

BatchStep = Callable[[Transaction, DataFrame], object]

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def stream_writer(
    stream_df: DataFrame, store: TableStore, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints inside the store, so both are kept or deleted together."""
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{store.path}/checkpoints/{name}"
    )
    return writer.trigger(**trigger)


def apply_batches(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    batch_fn: BatchStep,
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``batch_fn`` on each micro-batch in a transaction.

    Spark may replay its last batch after a restart. The batch ID is committed with the tables, so
    an already committed batch is detected and skipped.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Fully consume even a replayed batch; otherwise Spark does not commit its own state.
            batch_df = materialize(batch_df, store.spark)
            if batch_id <= store.snapshot().properties.get(batch_id_key, -1):
                return
            with store.transaction() as tables:
                batch_fn(tables, batch_df)
                tables.properties[batch_id_key] = batch_id

    writer = stream_writer(stream_df, store, name, interval).outputMode("update")
    with _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.foreachBatch(commit_batch).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def deduplicate_events(
    events_df: DataFrame, event_time_col: str, watermark: str | None
) -> DataFrame:
    """Deduplicate events by ``event_id`` and ``event_time_col``.

    Without a ``watermark``, Spark keeps every event ID in on-disk state and arrival order does not
    matter. With one, such as "14 days", it evicts IDs that far behind the latest event time, which
    bounds the state but drops events older than the watermark.
    """
    if watermark is not None:
        events_df = events_df.withWatermark(event_time_col, watermark)
    return events_df.dropDuplicates(["event_id", event_time_col])


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in the block, unless configured otherwise."""
    with _query_start_lock:
        unset_keys = [
            key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
