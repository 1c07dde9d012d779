"""Iterative algorithms on the rating graph and the neighbor graph.

Their state is written to shared storage as they go, which keeps plans short and lets a job outlive
its executors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alsoliked.functions.scores import weighted_sum
from alsoliked.joins import with_join_hint
from alsoliked.operators.groups import group_sizes, lookup_join
from alsoliked.operators.prepare import PAIR
from alsoliked.operators.recommend import generate_candidates, score_candidates
from alsoliked.operators.similarity import EDGE
from alsoliked.sources.scratch import RollingTable, materialize
from alsoliked.validation import require_positive

_ITERATIONS_PER_CHECKPOINT = 5
_NODE_KEYS = ["is_user", "id"]


def find_k_core(ratings: DataFrame, min_ratings: int) -> DataFrame:
    """The largest subset in which every user and every item has ``min_ratings`` ratings.

    Weak users and items are peeled off until none is left. A pass rewrites the table of degrees,
    and the ratings only once half of them are gone, so passes get cheaper as the core shrinks.
    """
    require_positive(min_ratings=min_ratings)
    is_weak = F.col("degree") < min_ratings
    degree_rounds = RollingTable()
    rating_rounds = RollingTable()
    degrees = degree_rounds.store(group_sizes(_arcs(ratings), _NODE_KEYS, "degree"))
    n_stored_arcs = 0
    while True:
        n_weak, n_arcs = degrees.agg(F.count_if(is_weak), F.sum("degree")).first()
        if not n_weak:
            return _filter_ratings_by_nodes(ratings, degrees)
        n_stored_arcs = n_stored_arcs or n_arcs
        if 2 * n_arcs <= n_stored_arcs:
            ratings = rating_rounds.store(_filter_ratings_by_nodes(ratings, degrees))
            n_stored_arcs = n_arcs
        lost = _arcs(ratings).join(
            with_join_hint(degrees.where(is_weak), n_weak), _NODE_KEYS, "left_semi"
        )
        ledger = degrees.where(~is_weak).union(lost.select("target.*", F.lit(-1)))
        # A node that is gone already, or has lost all its partners, has nobody left to weaken.
        balance = ledger.groupBy(*_NODE_KEYS).agg(F.sum("degree").alias("degree"))
        degrees = degree_rounds.store(balance.where(F.col("degree") > 0))


def build_star_forest(links: DataFrame) -> DataFrame:
    """Every linked node but the lowest of its component as ``child``, with that one as ``parent``.

    The links, in two columns, are rewired until every component is a star. That takes a number of
    passes logarithmic in the length of a chain, and never adds links (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    ends, rounds = links.columns, RollingTable()
    upward = links.select(
        F.greatest(*ends).alias("child"), F.least(*ends).alias("parent")
    )
    forest = rounds.store(upward.where(F.col("child") != F.col("parent")))
    while not _is_star_forest(forest):
        forest = rounds.store(_merge_parents(_compress_paths(forest)))
    return forest


def connected_components(items: DataFrame, links: DataFrame) -> DataFrame:
    """Each of the distinct ``items`` with its component's lowest id and size."""
    roots = build_star_forest(links.select(*EDGE)).toDF("item_id", "component_id")
    own_root = F.coalesce("component_id", "item_id").alias("component_id")
    labelled = (
        items.select("item_id")
        .join(roots, "item_id", "left")
        .select("item_id", own_root)
    )
    sized = lookup_join(
        labelled, group_sizes(roots, "component_id", "_leaves"), "component_id", "left"
    )
    size = (F.zeroifnull("_leaves") + 1).alias("component_size")
    return sized.select("item_id", "component_id", size)


def compute_transition_probabilities(neighbors: DataFrame) -> DataFrame:
    """The ``probability`` of stepping to each neighbor, in proportion to positive similarities."""
    list_total = F.sum("similarity").over(Window.partitionBy("item_id"))
    return neighbors.select(
        *EDGE, (F.col("similarity") / list_total).alias("probability")
    )


def centrality(
    items: DataFrame, neighbors: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The PageRank of the distinct ``items`` in a graph built with a symmetric measure.

    In such a graph an item without neighbors is nobody's neighbor. All those items have the same
    value, so what they pass on is known without asking the cluster in every iteration.
    """
    require_positive(iterations=iterations)
    # A loop that carries nothing keeps items that receive nothing in the table.
    loops = items.select("item_id", "item_id", F.lit(0.0))
    steps = materialize(compute_transition_probabilities(neighbors).union(loops))
    out_degrees = group_sizes(steps, "item_id", "size")
    n_items, n_isolated = out_degrees.agg(
        F.count("*"), F.count_if(F.col("size") == 1)
    ).first()
    even_share = 1 / max(n_items, 1)

    base = even_share
    values = out_degrees.select("item_id", F.lit(even_share).alias("centrality"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            values = materialize(values)
        base = (1 - damping + damping * n_isolated * base) * even_share
        received = F.sum(F.col("centrality") * F.col("probability"))
        values = (
            steps.join(values.hint("merge"), "item_id")
            .groupBy(F.col("neighbor_id").alias("item_id"))
            .agg((base + damping * received).alias("centrality"))
        )
    return values


def compute_random_walk_scores(
    history: DataFrame,
    neighbors: DataFrame,
    n_steps: int = 3,
    n_best: int | None = None,
) -> DataFrame:
    """Per user and unseen item, the expected visits of a walk from a random item of the user.

    After its first step a walk no longer depends on the user, so the rest is worked out once per
    item. With ``n_best``, the task that sums a user's scores cuts them to the ``top_items``.
    """
    require_positive(n_steps=n_steps)
    exits = materialize(
        compute_transition_probabilities(neighbors).withColumnRenamed(
            "probability", "similarity"
        )
    )

    def visits(walkers: DataFrame, paths: DataFrame, **options) -> DataFrame:
        nominated = generate_candidates(
            walkers.withColumnRenamed("score", "rating"), paths
        )
        scores = score_candidates(nominated, score=weighted_sum, **options)
        return scores.drop("evidence")

    def step(walkers: DataFrame) -> DataFrame:
        return visits(walkers, exits, history=walkers, exclude_seen=False)

    sized = lookup_join(history, group_sizes(history, "user_id", "size"), "user_id")
    start = materialize(sized.select(*PAIR, (1 / F.col("size")).alias("score")))
    arrived = materialize(step(start))

    # Each item reached walks on like a user. Setting off anew before every step sums all lengths.
    origins = arrived.select("item_id").distinct()
    onward = stay = materialize(
        origins.selectExpr("item_id AS user_id", "item_id", "1D AS score")
    )
    rounds = RollingTable()
    for _ in range(n_steps - 1):
        onward = rounds.store(stay.unionByName(step(onward)))
    return visits(
        arrived, onward.toDF(*EDGE, "similarity"), history=start, n_best=n_best
    )


def _arcs(ratings: DataFrame) -> DataFrame:
    """Every rating twice: as its user with the item as ``target``, and the other way round."""
    user = F.struct(F.lit(True).alias("is_user"), F.col("user_id").alias("id"))
    item = F.struct(F.lit(False).alias("is_user"), F.col("item_id").alias("id"))
    arcs = ratings.select(
        F.stack(F.lit(2), user, item, item, user).alias("source", "target")
    )
    return arcs.select("source.*", "target")


def _filter_ratings_by_nodes(ratings: DataFrame, nodes: DataFrame) -> DataFrame:
    kept = ratings
    for key, is_user in (("user_id", True), ("item_id", False)):
        survivors = nodes.where(F.col("is_user") == is_user).select(
            F.col("id").alias(key)
        )
        kept = lookup_join(kept, survivors, key, "left_semi")
    return kept.select(*ratings.columns)


def _get_min_parents(forest: DataFrame) -> DataFrame:
    return forest.groupBy("child").agg(F.min("parent").alias("lowest"))


def _compress_paths(forest: DataFrame) -> DataFrame:
    joined = lookup_join(
        forest, _get_min_parents(forest).toDF("parent", "lowest"), "parent", "left"
    )
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _merge_parents(forest: DataFrame) -> DataFrame:
    """Leave each child its lowest parent, and hang its other parents from that one."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = lookup_join(forest, _get_min_parents(forest), "child")
    return joined.select(
        child.alias("child"), F.col("lowest").alias("parent")
    ).distinct()


def _is_star_forest(forest: DataFrame) -> bool:
    ends = F.stack(F.lit(2), "child", F.lit(True), "parent", F.lit(False)).alias(
        "node", "is_child"
    )
    tangled = (F.max("is_child") & (F.count("*") > 1)).alias("tangled")
    return forest.select(ends).groupBy("node").agg(tangled).where("tangled").isEmpty()
