"""Co-rated cosine job that computes all item similarities or one user's top items from CSV."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.functions.scores import signed_weighted_mean
from alsoliked.operators.prepare import clean_ratings
from alsoliked.operators.sampling import DEFAULT_LIMIT, cap_history
from alsoliked.operators.serving import recommend_for_user
from alsoliked.operators.similarity import item_similarities
from alsoliked.sources.files import require_absent
from alsoliked.sources.ratings import CSV, Layout, read_ratings
from alsoliked.sources.scratch import materialize
from alsoliked.sources.sinks import write_score_lines, write_table
from alsoliked.sources.store import TableStore


def run_cosine_job(
    spark: SparkSession,
    source: str,
    output: str,
    user_id: int | None = None,
    *,
    layout: Layout = CSV,
    quarantine: TableStore | None = None,
    n_recommendations: int = 10,
    max_history: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Write and return all item similarities, or the recommendations for ``user_id`` if given.

    Similarities are written as Parquet, and recommendations as ``(score,item)`` lines.

    Similarities use each user's first ``max_history`` items by id. Scoring is unidirectional: a
    rated item contributes only to items with a lower id, including already rated ones. Use
    ``recommend_for_user`` for standard bidirectional scoring of unseen items.
    """
    require_absent(spark, output)
    ratings = clean_ratings(read_ratings(spark, source, layout, quarantine))
    if user_id is None:
        capped = materialize(cap_history(ratings, max_history))
        return write_table(item_similarities(capped, "cosine_corated"), output)

    recommendations = recommend_for_user(
        materialize(ratings),
        user_id,
        n_recommendations,
        max_history=max_history,
        score=signed_weighted_mean,
        lower_ids_only=True,
        exclude_seen=False,
    )
    recommendations = materialize(recommendations)
    write_score_lines(recommendations, output)
    return recommendations
