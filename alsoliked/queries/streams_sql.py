"""DuckDB reference SQL that computes the final state of each streaming query in batch."""

from alsoliked.queries import common_sql as sql

INGESTED_PREFERENCES = sql.with_line_counts(sql.PREFERENCE_LOG)

CURRENT_RATINGS = f"""
    SELECT user_id, item_id, rating, rated_at, event_id
    FROM ({sql.LATEST_EVENTS}) WHERE NOT withdrawn"""

_NEW_RATINGS = (
    f"SELECT DISTINCT * FROM rating_feed WHERE NOT withdrawn AND {sql.IS_VALID_RATING}"
)

TRENDING_ITEMS = sql.rank_per_key(
    f"""SELECT week_start, item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
        FROM (SELECT *,
                     make_timestamp(epoch_us(rated_at))::DATE - unnest(range(7))::INT AS week_start
              FROM ({_NEW_RATINGS})
              WHERE epoch_us(received_at) - epoch_us(rated_at) <= 72 * 3600e6)
        GROUP BY ALL""",
    "week_start",
    "n_ratings DESC, item_id",
    10,
)

CURRENT_SIMILARITIES = sql.similarities(CURRENT_RATINGS, sql.CORATED_COSINE)

_ACTIVE_HISTORIES = f"""
    FROM ({sql.PREFERENCES} UNION {sql.FEED_PREFERENCES})
    SEMI JOIN ({sql.FEED_PREFERENCES}) USING (user_id)"""
_ACTIVE_SCORES = sql.scores(
    _ACTIVE_HISTORIES, sql.OVERLAP_NEIGHBORS, sql.SIMILARITY_SUM
)
LIVE_RECOMMENDATIONS = f"""
    SELECT * EXCLUDE (evidence) FROM ({sql.best(sql.without(_ACTIVE_SCORES, _ACTIVE_HISTORIES))})"""

_MONITORED_NEIGHBORS = sql.neighbors(sql.RATINGS, sql.TANIMOTO, 50)
DAILY_ERROR = f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date, count(*) AS n_events,
           count(prediction) AS n_matched, avg(abs(prediction - rating)) AS mae
    FROM ({sql.predictions(_NEW_RATINGS, sql.RATINGS, _MONITORED_NEIGHBORS)})
    GROUP BY ALL"""
