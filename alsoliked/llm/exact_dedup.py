"""Exact deduplication by a tree merge of sorted digest runs, using only built-in functions.

Texts are duplicates if they are identical after collapsing consecutive ASCII whitespace to a space.

Each partition sorts its digests into a run with one entry per distinct text. In each round, groups
of ``fan_in`` partitions shuffle and merge their runs. Each digest is merged along a binomial tree
rooted at its hash partition, so load stays balanced and no partition ever holds all digests.
However many duplicates a text has, a merge receives its entries from at most ``fan_in`` partitions.
The texts themselves are never shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.llm.documents import (
    document_text,
    apply_dedup_decisions,
    dedup_priority,
    normalize_whitespace,
)
from alsoliked.operators.groups import shuffle_partitions
from alsoliked.sources.scratch import materialize

# Entries with the same SHA-256 digest merge only if length and an independent checksum also match.
_DEDUP_KEYS = ["digest", "n_bytes", "checksum"]


def find_exact_duplicates(docs: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each row.

    The duplicate with the smallest id is kept; null and empty texts are treated as equal. Repeated
    rows each count toward ``group_size`` and get the same decision.
    """
    return _compute_dedup_decisions(docs, fan_in).selectExpr(
        "seniority.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 4) -> DataFrame:
    """Return exactly one row per distinct text, keeping the smallest id, even if rows repeat."""
    return apply_dedup_decisions(docs, _compute_dedup_decisions(docs, fan_in))


def merge_runs(runs: DataFrame, n_partitions: int, fan_in: int) -> DataFrame:
    """Merge the runs of all ``origin`` partitions into one entry per text.

    Partitions are numbered in base ``radix``. Round ``r`` routes an entry by replacing digit ``r``
    of its current partition id with the same digit of the digest's target partition id.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, got {fan_in}")
    n_rounds = max(1, math.ceil(math.log2(n_partitions) / math.log2(fan_in)))
    radix = next(
        base for base in range(1, fan_in + 1) if base**n_rounds >= n_partitions
    )
    n_nodes = radix**n_rounds

    def place_value(number: Column, place: int) -> Column:
        return number % (place * radix) - number % place

    target_partition = F.pmod(F.hash("digest"), F.lit(n_nodes))
    runs = runs.withColumn("node", F.col("origin") % n_nodes)
    for place in (radix**level for level in range(n_rounds)):
        next_partition = (
            F.col("node")
            - place_value(F.col("node"), place)
            + place_value(target_partition, place)
        )
        runs = _merged(
            runs.withColumn("node", next_partition).repartitionById(n_nodes, "node"),
            "node",
        )
    return runs.drop("node")


def _merged(entries: DataFrame, partition_col: str) -> DataFrame:
    """Sort entries into one run per ``partition_col`` value and aggregate those for the same text."""
    return (
        entries.sortWithinPartitions(partition_col, *_DEDUP_KEYS)
        .groupBy(partition_col, *_DEDUP_KEYS)
        .agg(F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size"))
    )


def _compute_dedup_decisions(docs: DataFrame, fan_in: int) -> DataFrame:
    texts = docs.select(
        dedup_priority(), normalize_whitespace(document_text()).alias("text")
    )
    fingerprints = materialize(
        texts.select(
            "seniority",
            F.spark_partition_id().alias("origin"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("n_bytes"),
            F.crc32("text").alias("checksum"),
        )
    )
    singleton_groups = fingerprints.withColumns(
        {"keeper": F.col("seniority"), "group_size": F.lit(1)}
    )
    runs = _merged(singleton_groups, "origin")
    groups = merge_runs(runs, shuffle_partitions(docs.sparkSession), fan_in)
    # Join back through the runs to avoid skew: a large group is split by its origin partitions.
    duplicate_groups = runs.select("origin", *_DEDUP_KEYS).join(
        groups.where("group_size > 1"), _DEDUP_KEYS
    )
    canonical_key = F.coalesce("keeper", "seniority")
    return fingerprints.join(duplicate_groups, ["origin", *_DEDUP_KEYS], "left").select(
        "seniority",
        "digest",
        canonical_key.alias("keeper"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col("seniority")).alias("kept"),
    )
