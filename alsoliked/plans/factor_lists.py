"""Implicit matrix factorization recommendations, evaluated against a popularity baseline."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.learning.factors import (
    Factors,
    FactorSettings,
    fit_factors,
    add_popularity_prior,
)
from alsoliked.learning.retrieval import get_top_unseen_items
from alsoliked.operators.groups import union_all
from alsoliked.operators.prepare import PAIR
from alsoliked.operators.serving import fill_with_popular
from alsoliked.sources.store import TableStore

# Tuned by hit count on a 1/8 validation split of the training ratings, fitting on the other 7/8.
DEFAULT_FACTOR_SETTINGS = FactorSettings(
    rank=8, iterations=5, regularization=0.1, confidence=5.0
)
POPULARITY_WEIGHT = 1.0

_log = logging.getLogger(__name__)


def recommend_by_factors(
    preferences: DataFrame,
    store: TableStore,
    held_out: DataFrame | None = None,
    n: int = 10,
    settings: FactorSettings = DEFAULT_FACTOR_SETTINGS,
) -> DataFrame:
    """Fit and save a factor model, then save and return each user's top ``n`` unseen items.

    If distinct ``held_out`` pairs are given, the hit count and number of distinct recommended items
    for both the model and the popularity baseline are logged and written to ``hit_report``.
    """
    with store.transaction() as txn:
        factors = fit_factors(preferences, settings)
        add_popularity_prior(factors, preferences, POPULARITY_WEIGHT).save(txn)
        top_items = get_top_unseen_items(Factors.load(txn), preferences, n)
        recs = txn.replace("recommendations", top_items)
        if held_out is not None:
            baseline = fill_with_popular(
                recs.where(F.lit(False)), preferences, preferences, n
            )
            report = _hit_report({"factors": recs, "popularity": baseline}, held_out)
            for row in txn.replace("hit_report", report).collect():
                _log.info("%s: %d held-out hits, %d distinct items", *row)
    return recs


def _hit_report(recs_by_method: dict[str, DataFrame], held_out: DataFrame) -> DataFrame:
    all_recs = union_all(
        recs.select(F.lit(method).alias("method"), *PAIR)
        for method, recs in recs_by_method.items()
    )
    with_hit_flag = all_recs.join(
        held_out.select(*PAIR, F.lit(True).alias("hit")), PAIR, "left"
    )
    return with_hit_flag.groupBy("method").agg(
        F.count("hit").alias("n_hits"), F.count_distinct("item_id").alias("n_items")
    )
