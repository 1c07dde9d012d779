"""DuckDB reference SQL for the preparation queries."""

from alsoliked.queries import common_sql as sql

LOADED_RATINGS = sql.with_line_counts(sql.CSV_LOG)

INDEXED_RATINGS = f"""
    SELECT user_id AS user_key, item_id AS item_key,
           dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
           dense_rank() OVER (ORDER BY item_id) - 1 AS item_index, rating
    FROM ({sql.pipe_ratings("pipe_train_lines")})"""

PREFERENCE_MATRIX = f"""
    SELECT *, dense_rank() OVER (ORDER BY item_id) - 1 AS item_index,
           count(DISTINCT user_id) OVER () AS n_users
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n_prefs
          FROM ({sql.max_ratings(sql.PREFERENCE_LOG)}) QUALIFY n_prefs >= 2)"""

RECENT_HISTORIES = f"""
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, item_id)
                  AS recency_rank
    FROM (SELECT user_id, item_id, max(rating) AS rating, max(rated_at) AS rated_at
          FROM ratings WHERE {sql.IS_VALID_RATING} GROUP BY ALL)
    QUALIFY recency_rank <= 500 AND count(*) OVER (PARTITION BY user_id) >= 2"""

SAMPLED_HISTORIES = sql.sample_ratings(sql.RATINGS, ("user_id",))

DOWNSAMPLED_MATRIX = sql.top_n_per_key(
    SAMPLED_HISTORIES, "item_id", "md5('42:items:' || user_id || ':' || item_id)", 500
)

USER_VECTORS = f"""
    SELECT user_id, count(*) AS n_items, list(item_id ORDER BY item_id) AS item_ids,
           list(rating ORDER BY item_id) AS item_ratings
    FROM ({sql.RATINGS}) GROUP BY user_id"""

ITEM_VECTOR_BLOCKS = f"""
    SELECT item_id, block_no, n_users, list(user_id ORDER BY user_id) AS user_ids,
           list(rating ORDER BY user_id) AS user_ratings
    FROM (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_users,
                 (row_number() OVER (PARTITION BY item_id ORDER BY user_id) - 1) // 1000 AS block_no
          FROM ({sql.RATINGS}))
    GROUP BY ALL"""

HASH_SPLIT = f"""
    SELECT *, if(md5('holdout:' || user_id || ':' || item_id)[:2] < '33', 'test', 'train') AS subset
    FROM ({sql.RATINGS})"""

LEAVE_LAST_OUT_SPLIT = f"""
    SELECT *, if(first_rated_at IS NOT NULL AND count(*) OVER (PARTITION BY user_id) >= 2
                 AND row_number() OVER latest_first = 1, 'test', 'train') AS subset
    FROM (SELECT user_id, item_id, max(rating) AS rating, min(rated_at) AS first_rated_at
          FROM ratings WHERE {sql.IS_VALID_RATING} GROUP BY ALL)
    WINDOW latest_first AS (
        PARTITION BY user_id ORDER BY first_rated_at DESC NULLS LAST, item_id DESC)"""
