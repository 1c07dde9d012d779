"""Sparse vector representations of the rating matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.operators.groups import running_totals
from alsoliked.validation import require_positive

DEFAULT_BLOCK_SIZE = 1000


def user_vectors(ratings: DataFrame) -> DataFrame:
    """Return one row per user with ``n_items`` and parallel ``item_ids``/``item_ratings`` arrays.

    Each row holds a full user history. Use ``user_vector_blocks`` if that may not fit in memory.
    """
    entries = F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias(
        "_entries"
    )
    vectors = ratings.groupBy("user_id").agg(F.count("*").alias("n_items"), entries)
    return _split_entries(vectors, "item")


def user_vector_blocks(
    ratings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Return ``user_vectors`` split into consecutive blocks with a 0-based ``block_no``."""
    return _vector_blocks(ratings, "user", "item", block_size)


def item_vector_blocks(
    ratings: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Return blocks of each item's ``user_ids`` and ``user_ratings``, with its ``n_users``."""
    return _vector_blocks(ratings, "item", "user", block_size)


def explode_user_vectors(vectors: DataFrame) -> DataFrame:
    """Explode user vectors or vector blocks into rating rows, each with its user's ``n_items``."""
    entries = F.inline(F.arrays_zip("item_ids", "item_ratings")).alias(
        "item_id", "rating"
    )
    return vectors.select("user_id", entries, "n_items")


def _vector_blocks(
    ratings: DataFrame, row_dim: str, col_dim: str, block_size: int
) -> DataFrame:
    require_positive(block_size=block_size)
    row_key = f"{row_dim}_id"
    col_key = f"{col_dim}_id"
    numbered = running_totals(ratings, [col_key], within=row_key, position=F.lit(1))
    block_no = F.expr(f"(position - 1) div {block_size}").alias("block_no")
    blocks = numbered.groupBy(row_key, block_no).agg(
        F.max("position_total").alias(f"n_{col_dim}s"),
        F.sort_array(F.collect_list(F.struct(col_key, "rating"))).alias("_entries"),
    )
    return _split_entries(blocks, col_dim)


def _split_entries(vectors: DataFrame, col_dim: str) -> DataFrame:
    entries = F.col("_entries")
    arrays = {
        f"{col_dim}_ids": entries[f"{col_dim}_id"],
        f"{col_dim}_ratings": entries["rating"],
    }
    return vectors.withColumns(arrays).drop("_entries")
