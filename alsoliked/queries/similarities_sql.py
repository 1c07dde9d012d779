"""DuckDB reference SQL for the similarity queries."""

from alsoliked.queries import common_sql as sql


def _snap_to_zero(measure: str) -> str:
    return f"if(abs({measure}) < 1e-9, 0, {measure})"


def _log_likelihood_ratio(n_users: str) -> str:
    contingency_cells = (
        ("support", "na", "nb"),
        ("na - support", "na", f"{n_users} - nb"),
        ("nb - support", f"{n_users} - na", "nb"),
        (f"{n_users} - na - nb + support", f"{n_users} - na", f"{n_users} - nb"),
    )
    return " + ".join(
        f"if({cell} > 0, 2 * ({cell}) * ln(({cell}) * {n_users} / (({row_sum}) * ({col_sum}))), 0)"
        for cell, row_sum, col_sum in contingency_cells
    )


PAIR_MOMENTS = f"""
    SELECT item_id AS item_a, neighbor_id AS item_b, support, sx AS sum_x, sy AS sum_y,
           sxx AS sum_xx, syy AS sum_yy, sxy AS sum_xy
    FROM ({sql.moments(sql.RATINGS)}) WHERE item_id < neighbor_id"""

COOCCURRENCES = f"""
    SELECT * EXCLUDE (support) FROM ({sql.similarities(sql.PREFERENCES, sql.COOCCURRENCE)})"""

COSINES = sql.similarities(sql.RATINGS, sql.COSINE)

CORRELATIONS = sql.similarities(
    sql.center_ratings(sql.RATINGS, "item_id"), _snap_to_zero(sql.COSINE)
)

TANIMOTO_COEFFICIENTS = sql.similarities(sql.PREFERENCES, sql.TANIMOTO)

_LOG_LIKELIHOOD_RATIO = _log_likelihood_ratio(
    f"(SELECT count(DISTINCT user_id) FROM ({sql.PREFERENCES}))"
)
LOGLIKELIHOODS = sql.similarities(
    sql.PREFERENCES,
    f"if({_LOG_LIKELIHOOD_RATIO} < 1e-6, 0, 1 - 1 / (1 + {_LOG_LIKELIHOOD_RATIO}))",
)

CITY_BLOCK_SIMILARITIES = sql.similarities(
    sql.PREFERENCES, "1 / (1 + na + nb - 2 * support)"
)

EUCLIDEAN_SIMILARITIES = sql.similarities(
    sql.RATINGS, "1 / (1 + sqrt(greatest(qa + qb - 2 * sxy, 0)))"
)

SHRUNK_COSINES = sql.similarities(
    sql.RATINGS, f"{sql.CORATED_COSINE} * support / (support + 10)"
)

ADJUSTED_COSINES = sql.similarities(
    sql.center_ratings(sql.RATINGS, "user_id"), _snap_to_zero(sql.CORATED_COSINE)
)

STRONG_COSINES = sql.similarities(
    sql.RATINGS, sql.COSINE, "support >= 3 AND round(similarity, 9) >= 0.5"
)

CORATED_NEIGHBORS = sql.neighbors(sql.RATINGS, sql.CORATED_COSINE, 50, "support >= 3")

TOP_TANIMOTO_NEIGHBORS = f"""
    SELECT item_id, neighbor_id, similarity
    FROM ({sql.neighbors(sql.PREFERENCES, sql.TANIMOTO, 10, "similarity >= 0.2")})"""

NEAR_DUPLICATE_USERS = f"""
    WITH histories AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS h
        FROM ({sql.PREFERENCES}) QUALIFY h >= 10)
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
           count(*) / (a.h + b.h - count(*)) AS overlap
    FROM histories a JOIN histories b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.h, b.h HAVING overlap >= 0.8"""
