"""DuckDB reference SQL for the random walk and connected component queries."""

from alsoliked.queries import common_sql as sql
from alsoliked.queries.similarities_sql import NEAR_DUPLICATE_USERS


def _random_walk_step(previous_step: str) -> str:
    return f"""
        SELECT user_id, neighbor_id AS item_id, sum(chance * probability) AS chance
        FROM {previous_step} JOIN steps USING (item_id) GROUP BY user_id, neighbor_id"""


_EXPECTED_VISITS = f"""
    WITH steps AS MATERIALIZED (
             SELECT *, similarity / sum(similarity) OVER (PARTITION BY item_id) AS probability
             FROM ({sql.neighbors(sql.PREFERENCES, sql.TANIMOTO, 10)})),
         at_start AS (
             SELECT user_id, item_id, 1 / count(*) OVER (PARTITION BY user_id) AS chance
             FROM ({sql.PREFERENCES}) SEMI JOIN target_users USING (user_id)),
         after_one AS ({_random_walk_step("at_start")}),
         after_two AS ({_random_walk_step("after_one")}),
         after_three AS ({_random_walk_step("after_two")})
    SELECT user_id, item_id, sum(chance) AS score
    FROM (FROM after_one UNION ALL FROM after_two UNION ALL FROM after_three) GROUP BY ALL"""

RANDOM_WALK_LISTS = sql.best(sql.without(_EXPECTED_VISITS, sql.PREFERENCES))


def _connected_components(edges: str) -> str:
    """Label each ``node`` in the edges with its component's lowest node ID (``root``) and size."""
    return f"""
        WITH RECURSIVE links(node, other) AS MATERIALIZED ({edges}),
             arcs AS (FROM links UNION SELECT other, node FROM links),
             reached(node, origin) AS (
                 SELECT node, node FROM arcs GROUP BY node HAVING node < min(other)
                 UNION SELECT other, origin FROM reached JOIN arcs USING (node))
        SELECT *, count(*) OVER (PARTITION BY root) AS size
        FROM (SELECT node, min(origin) AS root FROM reached GROUP BY node)"""


_SIMILAR_ITEMS = sql.similarities(
    sql.PREFERENCES, sql.TANIMOTO, "support >= 3 AND similarity >= 0.2"
)
ITEM_COMPONENTS = f"""
    SELECT DISTINCT item_id, coalesce(root, item_id) AS component_id,
           coalesce(size, 1) AS component_size
    FROM ({sql.PREFERENCES})
    LEFT JOIN ({_connected_components(f"SELECT item_a, item_b FROM ({_SIMILAR_ITEMS})")}) ON node = item_id"""

ACCOUNT_RINGS = f"""
    SELECT node AS user_id, root AS ring_id, size AS ring_size
    FROM ({_connected_components(f"SELECT user_a, user_b FROM ({NEAR_DUPLICATE_USERS})")})"""
