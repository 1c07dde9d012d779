"""DuckDB reference SQL for the recommendation and prediction queries."""

from alsoliked.queries import common_sql as sql

_ONE_USER_SCORES = sql.scores(
    f"FROM ({sql.RATINGS}) WHERE user_id = 1",
    sql.edges(sql.RATINGS, sql.CORATED_COSINE, "support >= 3"),
    sql.WEIGHTED_MEAN,
)
UNSEEN_TOP_TEN = f"""
    SELECT * EXCLUDE (user_id) FROM ({sql.best(sql.without(_ONE_USER_SCORES, sql.RATINGS))})"""

COSINE_PREDICTIONS = sql.predictions(
    sql.HOLDOUT, sql.RATINGS, sql.neighbors(sql.RATINGS, sql.COSINE, 50)
)

_DEVIATIONS = sql.center_ratings(sql.RATINGS, "item_id")
_CORRELATIONS = sql.edges(
    _DEVIATIONS, sql.COSINE, "support >= 3 AND abs(similarity) >= 1e-6"
)
MEAN_CENTERED_PREDICTIONS = f"""
    SELECT user_id, item_id, mean + coalesce(prediction, 0) AS prediction, evidence
    FROM ({sql.predictions(sql.HOLDOUT, _DEVIATIONS, _CORRELATIONS)})
    LEFT JOIN ({sql.ITEM_MEANS}) USING (item_id)"""

SLOPE_ONE_PREDICTIONS = f"""
    SELECT test.user_id, test.item_id, count(support) AS evidence,
           sum(support * (own.rating + (sx - sy) / support)) / sum(support) AS prediction
    FROM ({sql.HOLDOUT}) test
    LEFT JOIN ({sql.RATINGS}) own ON own.user_id = test.user_id
    LEFT JOIN ({sql.moments(sql.RATINGS)}) pair
           ON pair.item_id = test.item_id AND pair.neighbor_id = own.item_id
    GROUP BY ALL"""

_TARGET_SCORES = f"FROM ({sql.OVERLAP_SCORES}) SEMI JOIN target_users USING (user_id)"

RECOMMENDATION_REASONS = f"""
    SELECT listed.user_id, listed.item_id, own.item_id AS via_item_id, score,
           similarity / score AS share,
           row_number() OVER (PARTITION BY listed.user_id, listed.item_id
                              ORDER BY round(similarity, 9) DESC, own.item_id) AS reason_rank
    FROM ({sql.best(_TARGET_SCORES)}) listed
    JOIN ({sql.PREFERENCES}) own ON own.user_id = listed.user_id
    JOIN ({sql.OVERLAP_NEIGHBORS}) near
      ON near.item_id = own.item_id AND near.neighbor_id = listed.item_id
    QUALIFY reason_rank <= 3"""

_ALL_CANDIDATES = f"""
    SELECT *, if(score IS NULL, 'popular', 'neighbors') AS origin
    FROM (SELECT DISTINCT user_id FROM target_users WHERE user_id IS NOT NULL)
    JOIN (SELECT item_id, count(*) AS n_users FROM ({sql.PREFERENCES}) GROUP BY ALL) ON true
    LEFT JOIN ({_TARGET_SCORES}) USING (user_id, item_id)"""
_ELIGIBLE_CANDIDATES = sql.without(
    sql.without(_ALL_CANDIDATES, sql.PREFERENCES), "FROM deny_pairs"
)
_CANDIDATE_ORDER = "origin, coalesce(round(score, 9), n_users) DESC, item_id"
LISTS_WITH_FALLBACK = f"""
    SELECT user_id, item_id, rank, score, origin
    FROM ({sql.rank_per_key(_ELIGIBLE_CANDIDATES, "user_id", _CANDIDATE_ORDER, 10)})"""

ITEM_AUDIENCES = sql.rank_per_key(
    f"FROM ({sql.OVERLAP_SCORES}) SEMI JOIN eligible_items USING (item_id)",
    "item_id",
    "round(score, 9) DESC, user_id",
    10,
)

_NEW_USER_PREFERENCES = (
    f"FROM ({sql.FEED_PREFERENCES}) ANTI JOIN ({sql.PREFERENCES}) USING (user_id)"
)
NEW_USER_LISTS = sql.best(
    sql.without(
        sql.scores(_NEW_USER_PREFERENCES, sql.OVERLAP_NEIGHBORS, sql.SIMILARITY_SUM),
        _NEW_USER_PREFERENCES,
    )
)

_PART_RATINGS = sql.max_ratings("""
    SELECT o_custkey AS user_id, l_partkey AS item_id, ceil(l_quantity / 5) / 2 AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey""")
_PART_NEIGHBORS = sql.neighbors(_PART_RATINGS, sql.CORATED_COSINE, 50, "support >= 3")
PART_LISTS = sql.best(
    sql.without(
        sql.scores(_PART_RATINGS, _PART_NEIGHBORS, sql.WEIGHTED_MEAN), _PART_RATINGS
    )
)

_BASKETS = sql.distinct_pairs(
    "SELECT l_orderkey AS user_id, l_partkey AS item_id FROM lineitem"
)
CO_PURCHASED_PARTS = sql.rank_per_key(
    f"""SELECT item_id AS part_id, neighbor_id AS other_part_id, support AS n_orders,
               support / na AS confidence
        FROM ({sql.moments(_BASKETS)})""",
    "part_id",
    "n_orders DESC, other_part_id",
    10,
)

_TRANSITIONS = f"""
    SELECT item_id,
           lead(item_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), item_id) AS next_item_id
    FROM ratings WHERE {sql.IS_VALID_RATING} AND rated_at IS NOT NULL GROUP BY user_id, item_id"""
NEXT_ITEMS = sql.rank_per_key(
    f"""SELECT item_id, next_item_id, count(*) AS n_users,
               count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
        FROM ({_TRANSITIONS}) WHERE next_item_id IS NOT NULL GROUP BY item_id, next_item_id""",
    "item_id",
    "n_users DESC, next_item_id",
    10,
)
