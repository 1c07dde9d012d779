"""Near-duplicate detection with SetSketch registers as the MinHash signature.

Documents with identical shingle sets are first deduplicated into one node. Nodes that match on an
LSH band share a bucket, a likelihood test on all registers filters the candidate pairs, and every
edge is verified on the full sets, so there are no false positives. A pair exactly at the 0.8
threshold shares no band about once in eight million, and more similar pairs far more rarely.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.llm.batches import Columns, map_slices
from alsoliked.llm.components import with_component
from alsoliked.llm.documents import (
    DEDUP_PRIORITY_TYPE,
    document_text,
    apply_dedup_decisions,
    dedup_priority,
)
from alsoliked.llm.near_links import find_bucket_components
from alsoliked.llm.ragged import Ragged
from alsoliked.llm.set_sketch import (
    N_REGISTERS,
    REGISTER_DTYPE,
    choose_band_width,
    sketch,
)
from alsoliked.llm.shingles import SimilarityRule
from alsoliked.operators.groups import lookup_join
from alsoliked.sources.scratch import materialize, materialize_result

# Even a one-word text samples a few thousand points before all its registers are set.
_TEXTS_PER_SLICE = 256


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every input row.

    Similar documents share an edge (see ``SimilarityRule``). ``component_id`` is the smallest id in
    the connected component, and that document is kept. A text that is null or has no words matches
    nothing. Duplicate rows all get the same result.
    """
    return _compute_dedup_decisions(
        docs, SimilarityRule(shingle_size, threshold)
    ).selectExpr(
        "seniority.doc_id", "n_shingles", "keeper.doc_id AS component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, even if rows repeat."""
    return apply_dedup_decisions(
        docs, _compute_dedup_decisions(docs, SimilarityRule(shingle_size, threshold))
    )


def _compute_dedup_decisions(docs: DataFrame, rule: SimilarityRule) -> DataFrame:
    texts = docs.select(dedup_priority(), document_text())

    def build_decisions() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, rule))
        shingle_sets = materialize(_deduplicate_shingle_sets(sketches))
        collisions = materialize(_find_band_collisions(shingle_sets, rule))
        components = find_bucket_components(
            collisions, _materialize_candidates(shingle_sets, collisions, texts), rule
        )

        component_roots = shingle_sets.selectExpr(
            "node AS component", "seniority AS keeper"
        )
        labeled_sets = with_component(
            shingle_sets.select("node", "set_digest"), components
        )
        canonical_docs = lookup_join(labeled_sets, component_roots, "component").select(
            "set_digest", "keeper"
        )
        canonical = F.coalesce("keeper", "seniority")
        is_kept = (canonical == F.col("seniority")).alias("kept")
        joined = lookup_join(sketches, canonical_docs, "set_digest", "left")
        return joined.select(
            "seniority", "n_shingles", canonical.alias("keeper"), is_kept
        )

    return materialize_result(docs.sparkSession, build_decisions)


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = rule.hashed_sets(batch["text"])
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        registers = Ragged(
            sketch(shingle_sets).ravel(), np.arange(len(shingle_sets) + 1) * N_REGISTERS
        )
        return batch["seniority"], digests, shingle_sets.lengths, registers.to_binary()

    schema = f"seniority {DEDUP_PRIORITY_TYPE}, set_digest binary, n_shingles bigint, registers binary"
    return map_slices(texts, sketch_batch, schema, _TEXTS_PER_SLICE)


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the top-priority document per non-empty set; assign ``node`` ids in priority order."""
    return (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min(F.struct("seniority", "n_shingles", "registers")).alias("senior"))
        .select("set_digest", "senior.*")
        .orderBy("seniority")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_band_collisions(shingle_sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``bucket, node, pivot`` for every node that shares a band with a lower-id node."""
    band_width = choose_band_width(rule.threshold)
    n_bytes = band_width * REGISTER_DTYPE.itemsize
    band_hashes = (
        F.xxhash64(F.lit(band), F.substring("registers", 1 + band * n_bytes, n_bytes))
        for band in range(N_REGISTERS // band_width)
    )
    members = shingle_sets.select(
        "node", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = buckets.where("n > 1").drop("n")
    return lookup_join(members, shared_buckets.hint("merge"), "bucket").where(
        "node != pivot"
    )


def _materialize_candidates(
    shingle_sets: DataFrame, collisions: DataFrame, texts: DataFrame
) -> DataFrame:
    """Materialize the sets that share a bucket, each with its top-priority document's text."""
    candidate_nodes = collisions.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidates = materialize(
        shingle_sets.select("node", "seniority").join(candidate_nodes, "node")
    )
    candidate_texts = texts.join(
        with_join_hint(candidates, candidates.count()), "seniority"
    ).dropDuplicates(["node"])
    sketches = shingle_sets.select("node", "n_shingles", "registers")
    return materialize(candidate_texts.select("node", "text").join(sketches, "node"))
