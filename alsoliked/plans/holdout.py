"""Holdout evaluation job for separate train and test files with string ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.operators.groups import dense_index, lookup_join
from alsoliked.operators.metrics import error_metrics, match_holdout
from alsoliked.operators.prepare import PAIR, clean_ratings
from alsoliked.operators.recommend import recommend
from alsoliked.operators.sampling import DEFAULT_LIMIT, DEFAULT_SEED, sample_history
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.rules import Rules
from alsoliked.sources.ratings import PIPE, Layout, read_ratings
from alsoliked.sources.scratch import materialize
from alsoliked.sources.store import TableStore


def evaluate_files(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    *,
    layout: Layout = PIPE,
    quarantine: TableStore | None = None,
    **eval_options: int,
) -> DataFrame:
    """Run ``evaluate_top_predictions`` on train and test directories of rating files."""
    train, test = (
        clean_ratings(
            read_ratings(spark, path, layout, quarantine, f"invalid_{name}_lines")
        )
        for name, path in (("train", train_path), ("test", test_path))
    )
    return evaluate_top_predictions(train, test, **eval_options)


def evaluate_top_predictions(
    train: DataFrame,
    test: DataFrame,
    *,
    sample_size: int = DEFAULT_LIMIT,
    seed: int = DEFAULT_SEED,
    min_support: int = 1,
    n_neighbors: int = 50,
    n_predictions: int = 500,
) -> DataFrame:
    """Compute ``mae`` over the ``n_matched`` test ratings found in their user's top predictions.

    Each user's sampled history is used both to train a co-rated cosine model and to generate
    candidates. Items that the user has already rated are not excluded.
    """
    history, test = _encode_ids(
        materialize(sample_history(train, sample_size, seed)), test
    )
    neighbors = nearest_neighbors(
        history, "cosine_corated", n_neighbors, min_support=min_support
    )
    predictions = recommend(
        history,
        materialize(neighbors),
        n_predictions,
        rules=Rules(users=test),
        exclude_seen=False,
    )
    return (
        match_holdout(predictions, test)
        .agg(*error_metrics())
        .select("mae", "n_matched")
    )


def _encode_ids(train: DataFrame, test: DataFrame) -> list[DataFrame]:
    """Encode ids as order-preserving integers to avoid repeating strings in every co-rating.

    Test ratings for cold-start users or items are dropped because they cannot be predicted.
    """
    tables = [train, test]
    for key in PAIR:
        id_mapping = materialize(dense_index(train, key, "_index"))
        tables = [
            lookup_join(table, id_mapping, key)
            .withColumn(key, F.col("_index"))
            .drop("_index")
            for table in tables
        ]
    return [materialize(table) for table in tables]
