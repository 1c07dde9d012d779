"""DuckDB reference SQL for the maintenance queries, written as full recomputations."""

from alsoliked.queries import common_sql as sql

MERGED_RATINGS = f"""
    SELECT user_id, item_id, rating, event_id FROM ({sql.LATEST_EVENTS}) WHERE NOT withdrawn
    UNION ALL SELECT *, NULL FROM ({sql.without(sql.RATINGS, sql.LATEST_EVENTS)})"""

REFRESHED_SIMILARITIES = sql.similarities(MERGED_RATINGS, sql.CORATED_COSINE)

_REMAINING_RATINGS = f"FROM ({sql.RATINGS}) ANTI JOIN target_users USING (user_id)"
PAIRS_AFTER_ERASURE = f"""
    SELECT item_a, item_b, earlier.support AS support_before,
           coalesce(later.support, 0) AS support_after, later.similarity AS similarity_after
    FROM ({sql.similarities(sql.RATINGS, sql.CORATED_COSINE)}) earlier
    LEFT JOIN ({sql.similarities(_REMAINING_RATINGS, sql.CORATED_COSINE)}) later USING (item_a, item_b)
    WHERE support_after < support_before"""


def _recommendation_lists(preferences: str) -> str:
    model = sql.neighbors(preferences, sql.COOCCURRENCE, 100)
    return sql.best(
        sql.without(sql.scores(preferences, model, sql.SIMILARITY_SUM), preferences)
    )


LIST_CHANGES = f"""
    SELECT user_id, item_id, earlier.rank AS old_rank, later.rank AS new_rank,
           CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'removed'
                ELSE 'moved' END AS change_type
    FROM ({_recommendation_lists(sql.PREFERENCES)}) earlier
    FULL JOIN ({_recommendation_lists(f"{sql.PREFERENCES} UNION {sql.FEED_PREFERENCES}")}) later
         USING (user_id, item_id)
    WHERE old_rank IS DISTINCT FROM new_rank"""
