"""Streaming recommendation updates for active users, scored with a static neighbor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from alsoliked.operators.changes import additions
from alsoliked.operators.groups import materialize_semi_join
from alsoliked.operators.prepare import PAIR, binarize
from alsoliked.operators.recommend import recommendation_lists
from alsoliked.plans.neighbor_model import NeighborModel
from alsoliked.sources.scratch import materialize
from alsoliked.sources.store import Snapshot, TableStore, Transaction
from alsoliked.streaming.batches import apply_batches

ACTIVITY = "activity"
LIVE_RECOMMENDATIONS = "live_lists"


def refresh_recommendations(
    events_df: DataFrame,
    store: TableStore,
    model: NeighborModel,
    interval: str | None = None,
) -> StreamingQuery:
    """Recompute and upsert recommendations for the users in each micro-batch.

    A user's history combines their items in the boolean ``model`` with those from all their events
    so far. Rating values and withdrawals are ignored.
    """
    if not model.boolean:
        raise ValueError("live lists need a model that was trained in boolean mode")

    def upsert_recommendations(tables: Transaction, batch_df: DataFrame) -> None:
        interactions_df = binarize(batch_df)
        tables.upsert(ACTIVITY, interactions_df, PAIR)
        active_users_df = materialize(interactions_df.select("user_id").distinct())
        training_df = materialize_semi_join(model.ratings, active_users_df, "user_id")
        history_df = materialize(
            binarize(training_df.unionByName(tables.pick(ACTIVITY, active_users_df)))
        )
        # Left join so users without recommendations still get a row, clearing their stale list.
        recs_df = active_users_df.join(
            recommendation_lists(model.recommend(history_df)), "user_id", "left"
        )
        tables.upsert(LIVE_RECOMMENDATIONS, recs_df, ["user_id"])

    return apply_batches(
        additions(events_df),
        store,
        LIVE_RECOMMENDATIONS,
        upsert_recommendations,
        interval,
    )


def live_recommendations(tables: Snapshot) -> DataFrame:
    """Return the stored recommendations as ``user_id, item_id, rank, score`` rows."""
    exploded_df = tables.read(LIVE_RECOMMENDATIONS).select("user_id", F.inline("items"))
    return exploded_df.select(*PAIR, "rank", "score")
