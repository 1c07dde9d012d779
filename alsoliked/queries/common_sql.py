"""Shared SQL builders for the DuckDB reference queries.

The reference queries deliberately use plain self-joins and window functions to stay independent of
the Spark implementation they validate. Each function builds and returns SQL text.
"""

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"

COOCCURRENCE = "support::DOUBLE"
TANIMOTO = "support / (na + nb - support)"
COSINE = "coalesce(sxy / nullif(sqrt(qa * qb), 0), 0)"
CORATED_COSINE = "coalesce(sxy / nullif(sqrt(sxx * syy), 0), 0)"

WEIGHTED_MEAN = (
    "coalesce(sum(similarity * rating) / nullif(sum(abs(similarity)), 0), 0)"
)
SIMILARITY_SUM = "sum(similarity)"


def max_ratings(rating_log: str) -> str:
    """Deduplicate ratings, keeping the highest finite rating per user and item."""
    return f"""
        SELECT user_id, item_id, max(rating) AS rating FROM ({rating_log}) WHERE {IS_VALID_RATING} GROUP BY ALL"""


def distinct_pairs(rating_log: str) -> str:
    """Select distinct user-item pairs with a constant rating of 1."""
    return max_ratings(
        f"SELECT user_id, item_id, 1::DOUBLE AS rating FROM ({rating_log})"
    )


def parse_integer(field: str) -> str:
    """Build an expression that parses a field as a 64-bit integer, or NULL if invalid."""
    return f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS BIGINT), NULL)"


def parse_decimal(field: str) -> str:
    """Build an expression that parses a decimal field as a double, or NULL if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS DOUBLE), NULL)"


def split_fields(table: str, separator: str, trim_chars: str = "' '") -> str:
    """Split each line of a table into trimmed fields, added as the list column ``f``."""
    return f"""
        SELECT *, [trim(x, {trim_chars}) FOR x IN regexp_split_to_array(line, {separator})] AS f
        FROM {table}"""


def parse_rating_log(split_lines: str, rating_expr: str) -> str:
    """Parse split lines into a rating log with integer IDs."""
    return f"""
        SELECT {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS item_id, {rating_expr} AS rating
        FROM ({split_lines})"""


def with_line_counts(rating_log: str) -> str:
    """Select the highest rating and the number of valid lines per user and item."""
    return f"""
        SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_lines
        FROM ({rating_log}) WHERE {IS_VALID_RATING} GROUP BY ALL"""


def pipe_ratings(table: str) -> str:
    """Parse and deduplicate ratings from a table of pipe-separated lines."""
    return max_ratings(f"""
        SELECT nullif(f[1], '') AS user_id, nullif(f[2], '') AS item_id,
               {parse_decimal("trim(f[3], ' ')")} AS rating
        FROM (SELECT string_split(line, '|') AS f FROM {table})""")


def top_n_per_key(query: str, partition_by: str, order_by: str, n: int) -> str:
    """Select the top ``n`` rows per partition key."""
    return f"FROM ({query}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) <= {n}"


def rank_per_key(query: str, partition_by: str, order_by: str, n: int) -> str:
    """Select the top ``n`` rows per partition key and add a ``rank`` column."""
    return f"""
        FROM (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS rank
              FROM ({query}))
        WHERE rank <= {n}"""


def sample_ratings(ratings: str, keys: tuple[str, ...] = ("user_id", "item_id")) -> str:
    """Downsample by each key in turn, keeping the 500 ratings with the lowest seeded hash per group."""
    for key in keys:
        ratings = top_n_per_key(
            ratings, key, "md5('42:' || user_id || ':' || item_id)", 500
        )
    return ratings


def center_ratings(ratings: str, key: str) -> str:
    """Mean-center ratings by user or item."""
    deviation = f"rating - avg(rating) OVER (PARTITION BY {key})"
    return f"SELECT user_id, item_id, {deviation} AS rating FROM ({ratings})"


def moments(ratings: str) -> str:
    """Aggregate statistics for every ordered pair of distinct items with a common user."""
    return f"""
        WITH cells AS MATERIALIZED (
            SELECT *, count(*) OVER item AS n, sum(rating * rating) OVER item AS q
            FROM ({ratings}) WINDOW item AS (PARTITION BY item_id))
        SELECT a.item_id, b.item_id AS neighbor_id, a.n AS na, b.n AS nb, a.q AS qa, b.q AS qb,
               count(*) AS support, sum(a.rating) AS sx, sum(b.rating) AS sy,
               sum(a.rating * a.rating) AS sxx, sum(b.rating * b.rating) AS syy,
               sum(a.rating * b.rating) AS sxy
        FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY ALL"""


def edges(ratings: str, measure: str, where: str = "true") -> str:
    """Compute item similarities with one row for each direction of a pair."""
    return f"""
        FROM (SELECT item_id, neighbor_id, {measure} AS similarity, support
              FROM ({moments(ratings)}))
        WHERE {where}"""


def similarities(ratings: str, measure: str, where: str = "true") -> str:
    """Compute item similarities with one row per unordered pair."""
    return f"""
        SELECT item_id AS item_a, neighbor_id AS item_b, similarity, support
        FROM ({edges(ratings, measure, where)}) WHERE item_id < neighbor_id"""


def neighbors(ratings: str, measure: str, n: int, where: str = "true") -> str:
    """Select the ``n`` nearest neighbors of each item."""
    order_by = "round(similarity, 9) DESC, support DESC, neighbor_id"
    return rank_per_key(edges(ratings, measure, where), "item_id", order_by, n)


def scores(history: str, model: str, rule: str) -> str:
    """Score each user's candidates: the neighbors of the items in their history."""
    return f"""
        SELECT user_id, neighbor_id AS item_id, {rule} AS score, count(*) AS evidence
        FROM ({history}) JOIN ({model}) USING (item_id) GROUP BY user_id, neighbor_id"""


def without(query: str, excluded_pairs: str) -> str:
    """Exclude the given user-item pairs with an anti join."""
    return f"FROM ({query}) ANTI JOIN ({excluded_pairs}) USING (user_id, item_id)"


def best(scored_items: str, n: int = 10) -> str:
    """Select the ``n`` highest-scoring items per user."""
    return rank_per_key(scored_items, "user_id", "round(score, 9) DESC, item_id", n)


def predictions(test: str, train: str, model: str) -> str:
    """Add a weighted-mean ``prediction`` and an ``evidence`` count to every test row."""
    return f"""
        WITH test AS ({test}),
             tried AS MATERIALIZED (
                 FROM (SELECT DISTINCT user_id, item_id AS neighbor_id FROM test)
                 JOIN ({train}) USING (user_id))
        SELECT test.*, prediction, coalesce(n_terms, 0) AS evidence
        FROM test LEFT JOIN (
            SELECT user_id, neighbor_id AS item_id, count(*) AS n_terms,
                   {WEIGHTED_MEAN} AS prediction
            FROM tried JOIN ({model}) USING (item_id, neighbor_id)
            GROUP BY user_id, neighbor_id) USING (user_id, item_id)"""


RATINGS = max_ratings("FROM ratings")
HOLDOUT = max_ratings("FROM holdout_ratings")
PREFERENCES = distinct_pairs("FROM ratings")
FEED_PREFERENCES = distinct_pairs("FROM rating_feed WHERE NOT withdrawn")
ITEM_MEANS = f"SELECT item_id, avg(rating) AS mean FROM ({RATINGS}) GROUP BY item_id"

CSV_FIELDS = split_fields("csv_lines", "','")
CSV_LOG = parse_rating_log(CSV_FIELDS, parse_decimal("f[3]"))
OPTIONAL_RATING = (
    f"CASE WHEN coalesce(f[3], '') = '' THEN 1 ELSE {parse_decimal('f[3]')} END"
)
PREFERENCE_FIELDS = split_fields("preference_lines", r"'[,\t]'")
PREFERENCE_LOG = parse_rating_log(PREFERENCE_FIELDS, OPTIONAL_RATING)

OVERLAP_NEIGHBORS = neighbors(PREFERENCES, TANIMOTO, 100)
OVERLAP_SCORES = without(
    scores(PREFERENCES, OVERLAP_NEIGHBORS, SIMILARITY_SUM), PREFERENCES
)

LATEST_EVENTS = top_n_per_key(
    """FROM rating_feed
       WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL
         AND (withdrawn OR isfinite(rating))""",
    "user_id, item_id",
    "rated_at DESC, event_id DESC",
    1,
)
