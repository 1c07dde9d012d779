"""Monitor a static model's daily prediction error on incoming ratings to signal when to retrain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alsoliked.functions.dates import utc_date
from alsoliked.operators.changes import additions
from alsoliked.operators.groups import lookup_join
from alsoliked.operators.metrics import absolute_error
from alsoliked.operators.prepare import PAIR, is_valid_rating
from alsoliked.plans.neighbor_model import NeighborModel
from alsoliked.sources.store import Snapshot, TableStore, Transaction
from alsoliked.streaming.batches import apply_batches, deduplicate_events

DAILY_ERROR = "daily_error"

_SUM_COLUMNS = ("n_events", "n_matched", "error_sum")


def monitor_prediction_error(
    events_df: DataFrame,
    store: TableStore,
    model: NeighborModel,
    interval: str | None = None,
    *,
    watermark: str | None = None,
) -> StreamingQuery:
    """Sum absolute errors by UTC date received. See ``deduplicate_events`` for state retention."""

    def update_daily_error(tables: Transaction, batch_df: DataFrame) -> None:
        scored_df = lookup_join(
            batch_df, model.predict(batch_df.select(*PAIR).distinct()), PAIR
        )
        error = absolute_error()
        metrics_df = scored_df.select(
            utc_date("received_at"), F.lit(1), error.isNotNull().cast("int"), error
        ).toDF("received_date", *_SUM_COLUMNS)
        if DAILY_ERROR in tables:
            metrics_df = metrics_df.unionByName(tables.read(DAILY_ERROR))
        sum_exprs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
        tables.replace(DAILY_ERROR, metrics_df.groupBy("received_date").agg(*sum_exprs))

    ratings_df = deduplicate_events(
        additions(events_df).where(is_valid_rating()), "received_at", watermark
    )
    return apply_batches(ratings_df, store, DAILY_ERROR, update_daily_error, interval)


def daily_prediction_error(tables: Snapshot) -> DataFrame:
    """Return ``n_events``, ``n_matched`` (events scored) and ``mae`` per ``received_date``."""
    mae = F.try_divide("error_sum", "n_matched").alias("mae")
    return tables.read(DAILY_ERROR).select(
        "received_date", "n_events", "n_matched", mae
    )
