"""Connected components of an edge list with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.llm.batches import Columns, map_groups
from alsoliked.operators.graph import build_star_forest
from alsoliked.operators.groups import lookup_join
from alsoliked.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component``, the minimum node id. That node is omitted.

    Bounded buckets of edges are contracted locally first, which saves most distributed iterations.
    """
    links = materialize(links.toDF("a", "b"))
    bucket = F.pmod(F.xxhash64("a", "b"), F.lit(1 + links.count() // LINKS_PER_TASK))
    star_edges = map_groups(
        links.withColumn("share", bucket),
        ["share"],
        _contract_edges,
        "a bigint, b bigint",
    )
    return build_star_forest(star_edges).toDF("node", "component")


def with_component(
    rows: DataFrame, components: DataFrame, name: str = "component"
) -> DataFrame:
    """Add the component id of each row's ``node``. An isolated node is its own component."""
    labelled = lookup_join(rows, components.toDF("node", name), "node", "left")
    return labelled.withColumn(name, F.coalesce(name, "node"))


def _contract_edges(links: pa.Table) -> Columns:
    nodes, endpoints = np.unique(
        [links["a"].to_numpy(), links["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]
