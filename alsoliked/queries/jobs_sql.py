"""DuckDB reference SQL for the end-to-end jobs."""

from alsoliked.queries import common_sql as sql

_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_EXPORT_DELIMITER = """
    CASE WHEN ends_with(file_name, '.dat') THEN '::'
         WHEN ends_with(file_name, '.txt') THEN ' +' ELSE ',' END"""


def _score_candidates(
    ratings: str,
    measure: str,
    n_neighbors: int = 100,
    max_preferences: int = 10,
    where: str = "true",
) -> str:
    model = sql.neighbors(sql.sample_ratings(ratings), measure, n_neighbors, where)
    top_preferences = sql.top_n_per_key(
        ratings, "user_id", "abs(rating) DESC, item_id", max_preferences
    )
    return sql.without(sql.scores(top_preferences, model, sql.WEIGHTED_MEAN), ratings)


def _boolean_lists(preferences: str, measure: str) -> str:
    model = sql.neighbors(sql.sample_ratings(preferences), measure, 100)
    return sql.best(
        sql.without(sql.scores(preferences, model, sql.SIMILARITY_SUM), preferences)
    )


_TAB_SEPARATED_LINE = f"regexp_replace(line, {_EXPORT_DELIMITER}, chr(9), 'g')"
FORMATTED_EXPORTS = f"""
    FROM (SELECT file_name, rtrim({_TAB_SEPARATED_LINE}, {_WHITE_SPACE}) AS line FROM export_lines)
    WHERE split_part(line, chr(9), 1) <> 'userId'"""

_CSV_RATINGS = sql.max_ratings(sql.CSV_LOG)
_CAPPED_RATINGS = sql.top_n_per_key(_CSV_RATINGS, "user_id", "item_id", 500)

CAPPED_COSINE_SIMILARITIES = sql.similarities(_CAPPED_RATINGS, sql.CORATED_COSINE)

_ONE_WAY_SCORES = sql.scores(
    f"FROM ({_CSV_RATINGS}) WHERE user_id = 1",
    sql.edges(_CAPPED_RATINGS, sql.CORATED_COSINE, "neighbor_id < item_id"),
    "coalesce(sum(similarity * rating) / nullif(sum(similarity), 0), 0)",
)
ONE_WAY_TOP_TEN = f"SELECT * EXCLUDE (user_id) FROM ({sql.best(_ONE_WAY_SCORES)})"

COOCCURRENCE_LISTS = sql.best(
    _score_candidates(sql.max_ratings(sql.PREFERENCE_LOG), sql.COOCCURRENCE)
)

BOOLEAN_LISTS = _boolean_lists(sql.distinct_pairs(sql.PREFERENCE_LOG), sql.TANIMOTO)

RULE_FILTERED_LISTS = sql.best(
    sql.without(
        f"""FROM ({_score_candidates(sql.RATINGS, sql.COOCCURRENCE)})
            SEMI JOIN target_users USING (user_id) SEMI JOIN eligible_items USING (item_id)""",
        "FROM deny_pairs",
    )
)

ALLOWED_LISTS = sql.best(f"""
    FROM ({_score_candidates(sql.RATINGS, sql.TANIMOTO)})
    SEMI JOIN allow_pairs USING (user_id, item_id)""")

_PRUNED_NEIGHBORS = sql.neighbors(
    sql.sample_ratings(sql.RATINGS), sql.COSINE, 100, "round(similarity, 9) >= 0.1"
)
PRUNED_COSINE_MATRIX = f"""
    SELECT DISTINCT least(item_id, neighbor_id) AS item_a,
           greatest(item_id, neighbor_id) AS item_b, similarity
    FROM ({_PRUNED_NEIGHBORS})"""

LISTS_AS_TEXT = f"""
    SELECT user_id, count(*) AS n_items,
           '[' || string_agg(printf('%d:%.6f', item_id, score), ',' ORDER BY rank) || ']'
               AS recommendations
    FROM ({_boolean_lists(sql.PREFERENCES, sql.COOCCURRENCE)}) GROUP BY user_id"""

COSINE_LISTS = sql.best(_score_candidates(sql.RATINGS, sql.COSINE))

_EXPORT_FIELDS = sql.split_fields(
    "export_lines", rf"'[,\t]|' || {_EXPORT_DELIMITER}", _WHITE_SPACE
)
_ACTIVE_USER_RATINGS = f"""
    FROM ({sql.max_ratings(sql.parse_rating_log(_EXPORT_FIELDS, sql.OPTIONAL_RATING))})
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 3"""
EXPORT_LISTS = f"""
    SELECT * EXCLUDE (evidence)
    FROM ({sql.best(_score_candidates(_ACTIVE_USER_RATINGS, sql.COOCCURRENCE, 20, 20, "support >= 2"), 5)})"""

_PIPE_RATINGS = sql.pipe_ratings("pipe_train_lines")
_PIPE_MODEL = sql.neighbors(_PIPE_RATINGS, sql.CORATED_COSINE, 50)
STRING_ID_LISTS = sql.best(
    sql.without(
        sql.scores(_PIPE_RATINGS, _PIPE_MODEL, sql.WEIGHTED_MEAN), _PIPE_RATINGS
    )
)

_TRAIN_RATINGS = sql.sample_ratings(_PIPE_RATINGS, ("user_id",))
_TRAINED_MODEL = sql.neighbors(_TRAIN_RATINGS, sql.CORATED_COSINE, 50)
_PREDICTIONS = sql.scores(_TRAIN_RATINGS, _TRAINED_MODEL, sql.WEIGHTED_MEAN)
TOP_PREDICTION_ERROR = f"""
    SELECT avg(abs(score - rating)) AS mae, count(*) AS n_matched
    FROM ({sql.best(_PREDICTIONS, 500)})
    JOIN ({sql.pipe_ratings("pipe_test_lines")}) USING (user_id, item_id)"""
