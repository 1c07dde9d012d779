"""DuckDB reference SQL for the exact reports."""

from alsoliked.queries import common_sql as sql

LINE_STATUS_COUNTS = f"""
    SELECT file_name, status, count(*) AS n_lines,
           count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
    FROM (SELECT file_name,
                 CASE WHEN trim(line, ' ') = '' THEN 'blank'
                      WHEN f[1] = 'userId' THEN 'header'
                      WHEN len(f) < 3 THEN 'short'
                      WHEN {sql.parse_integer("f[1]")} IS NULL THEN 'bad_id'
                      WHEN {sql.parse_integer("f[2]")} IS NULL THEN 'bad_id'
                      WHEN isfinite({sql.parse_decimal("f[3]")}) THEN 'valid'
                      ELSE 'bad_rating' END AS status
          FROM ({sql.CSV_FIELDS}))
    GROUP BY file_name, status"""


def _count_rule_list_issues(table: str, *keys: str) -> str:
    is_complete = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    is_unknown = " OR ".join(
        f"NOT EXISTS (FROM ratings r WHERE r.{key} = e.{key})" for key in keys
    )
    distinct_entries = f"(SELECT DISTINCT * FROM {table} WHERE {is_complete}) e"
    conflicts = "SELECT count(*) FROM (SELECT DISTINCT * FROM deny_pairs NATURAL JOIN allow_pairs)"
    return f"""
        SELECT '{table}' AS list_name, count(*) AS n_rows,
               count(*) FILTER (NOT ({is_complete})) AS n_incomplete,
               (SELECT count(*) FROM {distinct_entries}) AS n_entries,
               (SELECT count(*) FROM {distinct_entries} WHERE {is_unknown}) AS n_unknown,
               ({conflicts if len(keys) == 2 else "0"})::BIGINT AS n_conflicts
        FROM {table}"""


RULE_LIST_ISSUES = f"""
    {_count_rule_list_issues("target_users", "user_id")}
    UNION ALL {_count_rule_list_issues("eligible_items", "item_id")}
    UNION ALL {_count_rule_list_issues("deny_pairs", "user_id", "item_id")}
    UNION ALL {_count_rule_list_issues("allow_pairs", "user_id", "item_id")}"""

DUPLICATE_RATINGS = f"""
    SELECT user_id, item_id, count(*) AS n_rows, count(DISTINCT rating) AS n_values,
           max(rating) AS max_rating, avg(rating) AS mean_rating,
           first(rating ORDER BY rated_at DESC NULLS LAST, rating DESC) AS latest_rating
    FROM ratings WHERE {sql.IS_VALID_RATING} GROUP BY user_id, item_id HAVING n_rows >= 2"""

MATRIX_SUMMARY = f"""
    SELECT (SELECT count(*) FROM ratings) AS n_rows,
           (SELECT count(*) FROM ratings WHERE ({sql.IS_VALID_RATING}) IS NOT TRUE) AS n_invalid,
           count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT item_id) AS n_items, n_ratings / nullif(n_users * n_items, 0) AS density,
           avg(rating) AS mean_rating, coalesce(sum(h - 1) // 2, 0)::BIGINT AS n_co_ratings
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS h FROM ({sql.RATINGS}))"""

POPULARITY_CURVE = f"""
    SELECT *, row_number() OVER curve AS popularity_rank,
           sum(n_users) OVER curve / sum(n_users) OVER () AS cumulative_share
    FROM (SELECT item_id, count(*) AS n_users, sum(rating) AS rating_sum,
                 sum(rating * rating) AS square_sum, avg(rating) AS mean_rating
          FROM ({sql.RATINGS}) GROUP BY item_id)
    WINDOW curve AS (ORDER BY n_users DESC, item_id)"""

HISTORY_LIMIT_COSTS = f"""
    SELECT history_limit::BIGINT AS history_limit, count(*) FILTER (h > m) AS n_users_cut,
           coalesce(sum(m), 0)::BIGINT AS n_ratings,
           coalesce(sum(m * (m - 1) // 2), 0)::BIGINT AS n_co_ratings,
           n_co_ratings / nullif(sum(h * (h - 1) // 2), 0) AS co_rating_share
    FROM (SELECT *, if(h > history_limit, history_limit, h) AS m
          FROM (VALUES (20), (50), (100), (200), (500), (1000)) limits(history_limit)
          LEFT JOIN (SELECT count(*) AS h FROM ({sql.PREFERENCES}) GROUP BY user_id) ON true)
    GROUP BY history_limit"""
