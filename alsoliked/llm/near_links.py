"""Find similarity edges between sets in the same LSH bucket without a full self-join.

Each member is compared with its bucket's pivot (first member), which resolves a near-duplicate
cluster of any size in linear time. A bucket is unresolved if its other members still span multiple
components. Most of those only share boilerplate, and are safely pruned by counting their shingles
that occur outside their component. The rest are compared exhaustively, in tiles of bounded size
that emit no more edges than they have members. The connected components are therefore the same as
with an all-pairs comparison in every bucket.

``shingle_sets`` has one ``node, n_shingles, registers, text`` row per set in a shared bucket.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.llm.batches import (
    Columns,
    column,
    map_groups,
    map_slices,
    decode_binary_column,
)
from alsoliked.llm.components import find_components, with_component
from alsoliked.llm.set_sketch import N_REGISTERS, REGISTER_DTYPE, JointEstimate
from alsoliked.llm.shingles import SimilarityRule, JaccardVerifier
from alsoliked.operators.groups import lookup_join
from alsoliked.sources.scratch import materialize

TILE_BYTES = 2 << 20

# Per-member overhead on top of the text size. This bounds the number of short texts in a tile.
_MEMBER_BYTES = 2 << 10
_EDGE_SCHEMA = "a bigint, b bigint"


def find_bucket_components(
    collisions: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Find connected components, given ``bucket, node, pivot`` for all non-pivot members."""
    pairs = collisions.selectExpr("pivot AS a", "node AS b").distinct()
    components = find_components(
        _verify_pairs(
            _filter_pairs_by_sketch(pairs, shingle_sets, rule), shingle_sets, rule
        )
    )

    members = with_component(collisions.select("bucket", "node"), components)
    unresolved = materialize(_get_unresolved_members(members).drop("first"))
    if unresolved.isEmpty():
        return components
    candidates = lookup_join(
        unresolved,
        _filter_by_shingle_overlap(unresolved, shingle_sets, rule),
        "node",
        "left_semi",
    )
    remaining = materialize(_get_unresolved_members(materialize(candidates)))
    if remaining.isEmpty():
        return components
    return find_components(
        components.union(_find_edges_by_tile(remaining, shingle_sets, rule))
    )


def _join_pair_attributes(
    pairs: DataFrame, shingle_sets: DataFrame, *col_names: str
) -> DataFrame:
    for side in ("a", "b"):
        aliased_cols = (F.col(name).alias(f"{name}_{side}") for name in col_names)
        pairs = lookup_join(
            pairs, shingle_sets.select(F.col("node").alias(side), *aliased_cols), side
        )
    return pairs


def _filter_pairs_by_sketch(
    pairs: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    def filter_batch(batch: pa.RecordBatch) -> Columns:
        left, right = (
            (
                _decode_registers(batch[f"registers_{side}"]),
                batch[f"n_shingles_{side}"].to_numpy(),
            )
            for side in ("a", "b")
        )
        return (
            batch.select(["a", "b"])
            .filter(_may_be_similar(*left, *right, rule))
            .columns
        )

    return map_slices(
        _join_pair_attributes(pairs, shingle_sets, "registers", "n_shingles"),
        filter_batch,
        _EDGE_SCHEMA,
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> Columns:
        texts = pa.concat_arrays([batch["text_a"], batch["text_b"]]).dictionary_encode()
        verifier = JaccardVerifier(texts.dictionary, rule)
        index_pairs = texts.indices.to_numpy().reshape(2, -1).T
        is_match = np.concatenate(
            [verifier.resembles(pair[0], pair[1:]) for pair in index_pairs]
        )
        return batch.select(["a", "b"]).filter(is_match).columns

    return map_slices(
        _join_pair_attributes(pairs, shingle_sets, "text"), verify_batch, _EDGE_SCHEMA
    )


def _spans_components():
    return (F.min("component") != F.max("component")).alias("is_open")


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span components, each with its bucket's ``first`` node."""
    buckets = members.groupBy("bucket").agg(
        _spans_components(), F.min("node").alias("first")
    )
    return lookup_join(members, buckets.where("is_open").drop("is_open"), "bucket")


def _filter_by_shingle_overlap(
    unresolved: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match."""

    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        hashes = rule.hashed_sets(batch["text"]).to_arrow().view(pa.list_(pa.int64()))
        return batch["node"], batch["component"], hashes

    nodes = unresolved.select("node", "component").distinct()
    texts = nodes.join(shingle_sets.select("node", "text"), "node")
    shingles = materialize(
        map_slices(
            texts,
            hash_shingles,
            "node bigint, component bigint, shingles array<bigint>",
        )
    ).select(
        "node",
        "component",
        F.size("shingles").cast("bigint").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = (
        shingles.groupBy("shingle").agg(_spans_components()).where("is_open")
    )
    overlaps = lookup_join(
        shingles, shared_shingles.hint("merge"), "shingle", "left_semi"
    )
    overlap_counts = overlaps.groupBy("node", "size").count()
    return overlap_counts.where(rule.is_reached(F.col("count"), F.col("size"))).select(
        "node"
    )


def _find_edges_by_tile(
    members: DataFrame, shingle_sets: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare members tile by tile, skipping pairs within the largest component.

    Overlapping buckets are merged into one group (``crowd``) to avoid comparing pairs per band.
    """
    bucket_groups = find_components(members.select("first", "node"))
    nodes = with_component(
        members.select("node", "component").distinct(), bucket_groups, "crowd"
    )
    texts = materialize(nodes.join(shingle_sets, "node"))
    size_bytes = F.sum(F.octet_length("text") + _MEMBER_BYTES).alias("size")
    layouts = (
        texts.groupBy("crowd", "component")
        .agg(size_bytes)
        .groupBy("crowd")
        .agg(
            F.max(F.struct("size", "component"))["component"].alias("largest"),
            F.ceil(F.max("size") / TILE_BYTES).alias("n_inner"),
            F.ceil((F.sum("size") - F.max("size")) / TILE_BYTES).alias("n_outer"),
        )
    )
    in_largest = F.col("component") == F.col("largest")
    node_hash = F.xxhash64("node")
    inner_tile = F.col("n_outer") + F.pmod(node_hash, "n_inner")
    n_paired_tiles = F.col("n_outer") + F.when(in_largest, 0).otherwise(
        F.col("n_inner")
    )
    tiled = (
        lookup_join(texts, layouts, "crowd")
        .withColumn(
            "tile",
            F.when(in_largest, inner_tile).otherwise(F.pmod(node_hash, "n_outer")),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
    )
    return map_groups(
        tiled,
        ["crowd", "low", "high"],
        partial(_compare_tiles, rule=rule),
        _EDGE_SCHEMA,
    )


def _compare_tiles(members: pa.Table, rule: SimilarityRule) -> Columns:
    """Return a spanning forest of the component-level edges between two tiles or within one."""
    registers = _decode_registers(members["registers"])
    sizes = members["n_shingles"].to_numpy()
    labels = members["component"].to_numpy().copy()
    tiles = members["tile"].to_numpy()
    is_candidate = tiles == members["high"][0].as_py()
    verifier = JaccardVerifier(column(members, "text"), rule)
    edges = []
    for row in np.flatnonzero(tiles == members["low"][0].as_py()):
        is_candidate[row] = False
        candidates = np.flatnonzero(is_candidate & (labels != labels[row]))
        candidates = candidates[
            _may_be_similar(
                registers[row],
                sizes[row],
                registers[candidates],
                sizes[candidates],
                rule,
            )
        ]
        matched_labels = np.unique(
            labels[candidates[verifier.resembles(row, candidates)]]
        )
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return np.array(edges, dtype=np.int64).reshape(-1, 2).T


def _decode_registers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return decode_binary_column(values, REGISTER_DTYPE).reshape(-1, N_REGISTERS)


def _may_be_similar(
    registers_a, size_a, registers_b, size_b, rule: SimilarityRule
) -> np.ndarray:
    passes_size_filter = rule.is_reached(
        np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    )
    return passes_size_filter & JointEstimate(
        registers_a, size_a, registers_b, size_b
    ).may_reach(rule.threshold)
