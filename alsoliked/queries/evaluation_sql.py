"""DuckDB reference SQL for the evaluation queries."""

from alsoliked.queries import common_sql as sql

_ERROR_METRICS = "count(prediction) AS n_matched, avg(abs(prediction - rating)) AS mae"


def _predict_ratings(
    measure: str, train: str = sql.RATINGS, test: str = sql.HOLDOUT
) -> str:
    return sql.predictions(test, train, sql.neighbors(train, measure, 50))


RANKING_QUALITY = f"""
    SELECT count(*) AS n_users, avg((hits > 0)::INT) AS hit_rate, avg(hits / 10) AS mean_precision,
           avg(hits / targets) AS mean_recall,
           avg(gain / list_sum([1 / log2(r + 2) FOR r IN range(least(targets, 10))])) AS mean_ndcg
    FROM (SELECT count(*) AS targets, count(rank) AS hits,
                 coalesce(sum(1 / log2(rank + 1)), 0) AS gain
          FROM ({sql.without(sql.distinct_pairs("FROM holdout_ratings"), sql.PREFERENCES)})
          LEFT JOIN ({sql.best(sql.OVERLAP_SCORES)}) USING (user_id, item_id)
          GROUP BY user_id)"""

ERROR_BY_MEASURE = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, {_ERROR_METRICS}, n_matched / nullif(count(*), 0) AS coverage,
               sqrt(avg((prediction - rating) ** 2)) AS rmse
        FROM ({_predict_ratings(measure)})"""
    for name, measure in (
        ("cooccurrence", sql.COOCCURRENCE),
        ("tanimoto", sql.TANIMOTO),
        ("cosine", sql.COSINE),
        ("cosine_corated", sql.CORATED_COSINE),
    )
)


def _errors_by_list_length(min_support: int) -> str:
    ranked_neighbors = sql.neighbors(
        sql.RATINGS, sql.CORATED_COSINE, 100, f"support >= {min_support}"
    )
    error_metrics = " UNION ALL ".join(
        f"""SELECT {n}::BIGINT AS n_neighbors, {min_support}::BIGINT AS min_support, {_ERROR_METRICS}
            FROM ({sql.predictions(sql.HOLDOUT, sql.RATINGS, f"FROM longest WHERE rank <= {n}")})"""
        for n in (10, 20, 50, 100)
    )
    return f"(WITH longest AS MATERIALIZED ({ranked_neighbors}) {error_metrics})"


ERROR_BY_NEIGHBORHOOD = " UNION ALL ".join(map(_errors_by_list_length, (1, 3, 5)))


def _filter_by_fold(comparison: str) -> str:
    fold_expr = "('0x' || md5('cv:' || user_id || ':' || item_id)[:4])::INT % 5"
    return f"FROM ({sql.RATINGS}) WHERE {fold_expr} {comparison}"


ERROR_BY_FOLD = " UNION ALL ".join(
    f"""SELECT {fold}::BIGINT AS fold, count(*) AS n_test, {_ERROR_METRICS}
        FROM ({_predict_ratings(sql.COSINE, train=_filter_by_fold(f"<> {fold}"), test=_filter_by_fold(f"= {fold}"))})"""
    for fold in range(5)
)

_FIRST_RATINGS = sql.top_n_per_key(
    f"""SELECT *, year(make_timestamp(epoch_us(rated_at))) AS rated_in
        FROM ratings WHERE {sql.IS_VALID_RATING} AND rated_at IS NOT NULL""",
    "user_id, item_id",
    "rated_at, rating DESC",
    1,
)


def _per_test_year(comparison: str) -> str:
    """Select ratings with composite IDs that include the test year, so each year gets its own model."""
    return f"""
        SELECT [test_year, user_id] AS user_id, [test_year, item_id] AS item_id, rating, test_year
        FROM ({_FIRST_RATINGS})
        JOIN (SELECT DISTINCT rated_in AS test_year FROM ({_FIRST_RATINGS}))
          ON rated_in {comparison} test_year"""


ERROR_BY_YEAR = f"""
    SELECT test_year, count(*) AS n_test, {_ERROR_METRICS},
           (SELECT count(*) FROM ({_FIRST_RATINGS}) WHERE rated_in < test_year) AS n_train
    FROM ({_predict_ratings(sql.TANIMOTO, train=_per_test_year("<"), test=_per_test_year("="))})
    GROUP BY test_year"""

ERROR_BY_HISTORY = f"""
    SELECT CASE WHEN h >= 100 THEN 100 WHEN h >= 20 THEN 20 WHEN h >= 5 THEN 5 WHEN h >= 1 THEN 1
                ELSE 0 END::BIGINT AS min_history,
           count(*) AS n_test, {_ERROR_METRICS},
           avg(abs(mean - rating)) FILTER (prediction IS NOT NULL) AS item_mean_mae
    FROM ({_predict_ratings(sql.TANIMOTO)})
    LEFT JOIN (SELECT user_id, count(*) AS h FROM ({sql.RATINGS}) GROUP BY ALL) USING (user_id)
    LEFT JOIN ({sql.ITEM_MEANS}) USING (item_id)
    GROUP BY min_history"""

ERROR_BY_EVIDENCE = f"""
    SELECT min_evidence::BIGINT AS min_evidence, {_ERROR_METRICS},
           n_matched / nullif((SELECT count(*) FROM ({sql.HOLDOUT})), 0) AS coverage,
           sqrt(avg((prediction - rating) ** 2)) AS rmse
    FROM (VALUES (1), (2), (3), (5), (10)) minimums(min_evidence)
    LEFT JOIN ({_predict_ratings(sql.COSINE)}) ON evidence >= min_evidence
    GROUP BY min_evidence"""

LIST_DIVERSITY = f"""
    WITH lists AS MATERIALIZED (SELECT user_id, item_id FROM ({sql.best(sql.OVERLAP_SCORES)})),
         pairs AS ({sql.PREFERENCES})
    FROM (SELECT user_id, count(*) AS n_items, avg(-log2(reach)) AS novelty
          FROM lists
          JOIN (SELECT item_id, count(*) / (SELECT count(DISTINCT user_id) FROM pairs) AS reach
                FROM pairs GROUP BY item_id) USING (item_id)
          GROUP BY user_id)
    LEFT JOIN (SELECT user_id, 1 - avg(coalesce(similarity, 0)) AS diversity
               FROM lists JOIN lists others(user_id, neighbor_id) USING (user_id)
               LEFT JOIN ({sql.edges("FROM pairs", sql.TANIMOTO)}) USING (item_id, neighbor_id)
               WHERE item_id < neighbor_id GROUP BY user_id) USING (user_id)"""

ITEM_EXPOSURE = f"""
    SELECT item_id, n_users, coalesce(listed, 0) AS n_lists, mean_rank,
           coalesce((listed / sum(listed) OVER ()) / (n_users / sum(n_users) OVER ()), 0)
               AS exposure_ratio
    FROM (SELECT item_id, count(*) AS n_users FROM ({sql.PREFERENCES}) GROUP BY ALL)
    LEFT JOIN (SELECT item_id, count(*) AS listed, avg(rank) AS mean_rank
               FROM ({sql.best(sql.OVERLAP_SCORES)}) GROUP BY ALL) USING (item_id)"""

NEIGHBOR_RETENTION = f"""
    SELECT item_id, count(whole.rank) AS n_full, count(cut.rank) AS n_sampled,
           count(whole.rank + cut.rank) AS n_common, n_common / n_full AS overlap
    FROM ({sql.neighbors(sql.PREFERENCES, sql.TANIMOTO, 50)}) whole
    FULL JOIN ({sql.neighbors(sql.sample_ratings(sql.PREFERENCES), sql.TANIMOTO, 50)}) cut
         USING (item_id, neighbor_id)
    GROUP BY item_id HAVING n_full > 0"""
