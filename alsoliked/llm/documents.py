"""Helpers for selecting a document table's id and text and applying deduplication decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.sources.scratch import materialize

DEDUP_PRIORITY_TYPE = "struct<no_id: boolean, doc_id: bigint, text_hash: bigint>"

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid conflicts with other columns."""
    return docs.select(document_id(), document_text())


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def dedup_priority() -> Column:
    """Return a sort key that identifies a document. The duplicate with the lowest key is kept.

    The key orders by ``doc_id`` with nulls last and breaks ties by text hash.
    """
    is_null_id = F.col("doc_id").isNull().alias("no_id")
    return F.struct(
        is_null_id, document_id(), F.xxhash64("text").alias("text_hash")
    ).alias("seniority")


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per ``kept`` document, given a decision for every row keyed by ``seniority``."""
    duplicates = materialize(
        decisions.groupBy("seniority")
        .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
        .drop("n_rows")
    )
    n_duplicates, n_repeated = duplicates.agg(F.count("*"), F.count_if("kept")).first()
    keyed_docs = docs.select(dedup_priority(), F.struct("*").alias("row"))
    retained_docs = keyed_docs.join(
        with_join_hint(duplicates, n_duplicates), "seniority", "left_anti"
    )
    if n_repeated:
        repeated_keys = with_join_hint(duplicates.where("kept"), n_repeated)
        deduplicated = keyed_docs.join(
            repeated_keys, "seniority", "left_semi"
        ).dropDuplicates(["seniority"])
        retained_docs = retained_docs.unionByName(deduplicated)
    return retained_docs.select("row.*")
