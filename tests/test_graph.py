"""Tests for graph algorithms against in-memory reference implementations."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from alsoliked.operators import graph
from alsoliked.operators.graph import centrality, connected_components, find_k_core
from alsoliked.operators.similarity import nearest_neighbors
from alsoliked.sources.scratch import scratch_path, scratch_scope
from tests.samples import skewed_ratings
from tests.support import make_df, collect_as_dict, collect_sorted


def expected_components(items, edges):
    components = {item: {item} for item in items}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (item, min(component), len(component)) for item, component in components.items()
    )


def test_k_core_shrinks_scans_and_deletes_intermediate_tables(spark, monkeypatch):
    core = [(user, item, 1.0) for user in (-1, -2) for item in (0, -1)]
    chain = [(user, user + offset, 1.0) for user in range(10) for offset in (0, 1)]
    scan_sizes, original_arcs = [], graph._arcs
    monkeypatch.setattr(
        graph, "_arcs", lambda df: scan_sizes.append(df.count()) or original_arcs(df)
    )
    with scratch_scope(spark):
        assert collect_sorted(find_k_core(make_df(spark, core + chain), 2)) == sorted(
            core
        )
        scratch_tables = list(
            Path(urlparse(scratch_path(spark, "probe")).path).parent.iterdir()
        )
    assert sorted(set(scan_sizes)) == [6, 12, 24] and len(scratch_tables) == 2


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(-20, 180), 200)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 290))]
    edges += [(295, 296), (296, 295), (295, 296), (297, 297)]
    items = make_df(spark, [(item,) for item in range(-20, 300)], "item_id bigint")
    actual = connected_components(
        items, make_df(spark, edges, "item_id bigint, neighbor_id bigint")
    )
    assert collect_sorted(actual) == expected_components(range(-20, 300), edges)


def test_centrality_matches_power_iteration(skewed):
    neighbors = nearest_neighbors(skewed, "tanimoto", 3)
    items = sorted({item for _, item, _ in skewed_ratings()})
    weights = np.zeros((len(items), len(items)))
    for item, neighbor, similarity in collect_sorted(
        neighbors, "item_id", "neighbor_id", "similarity"
    ):
        weights[items.index(item), items.index(neighbor)] = similarity
    assert not weights[items.index(50)].any()
    weights[~weights.any(axis=1)] = 1
    expected = np.full(len(items), 1 / len(items))
    for _ in range(20):
        expected = 0.15 / len(items) + 0.85 * (expected / weights.sum(axis=1)) @ weights

    actual = collect_as_dict(centrality(skewed.select("item_id").distinct(), neighbors))
    assert actual == pytest.approx(dict(zip(items, expected, strict=True)), rel=1e-11)
