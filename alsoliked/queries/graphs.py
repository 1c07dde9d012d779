"""Graph queries over the user-item rating graph and the item neighbor graph."""

from pyspark.sql import DataFrame, SparkSession

from alsoliked.operators import graph
from alsoliked.operators.groups import semi_join
from alsoliked.operators.search import find_account_rings, build_overlap_edges
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.queries import inputs
from alsoliked.sources.tables import read_table

N_NEIGHBORS = 10


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the rating graph, where every user and item has at least five ratings."""
    return graph.find_k_core(inputs.ratings(spark, data_dir), 5)


def item_similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of items linked by Jaccard similarity >= 0.2 and >= 3 common users."""
    preferences = inputs.load_preferences(spark, data_dir)
    edges = build_overlap_edges(preferences, 0.2, min_support=3)
    return graph.connected_components(preferences.select("item_id").distinct(), edges)


def duplicate_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate accounts into rings, so that each ring can be counted as one user."""
    return find_account_rings(
        inputs.load_preferences(spark, data_dir), 0.8, min_items=10
    )


def item_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's centrality in the neighbor graph to model "more like this" browsing."""
    preferences = inputs.load_preferences(spark, data_dir)
    neighbors = nearest_neighbors(preferences, "tanimoto", N_NEIGHBORS)
    return graph.centrality(preferences.select("item_id").distinct(), neighbors)


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per target user with a three-step random walk from their rated items."""
    preferences = inputs.load_preferences(spark, data_dir)
    neighbors = nearest_neighbors(preferences, "tanimoto", N_NEIGHBORS)
    history = semi_join(
        preferences, read_table(spark, data_dir, "target_users"), "user_id"
    )
    return graph.compute_random_walk_scores(history, neighbors, n_best=10)
