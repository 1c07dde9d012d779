"""Ingestion jobs that convert raw files into cleaned files and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.functions.fields import ASCII_WHITESPACE
from alsoliked.operators.exports import drop_header_rows, normalize_delimiters
from alsoliked.operators.groups import dense_index, lookup_join
from alsoliked.operators.pairs import count_users
from alsoliked.operators.prepare import (
    PAIR,
    clean_ratings,
    clean_ratings_with_counts,
    filter_active_users,
)
from alsoliked.operators.splits import TEST, TRAIN
from alsoliked.operators.vectors import (
    item_vector_blocks,
    explode_user_vectors,
    user_vector_blocks,
)
from alsoliked.sources.files import appearing_at_once
from alsoliked.sources.lines import read_lines, write_lines
from alsoliked.sources.ratings import CSV, PREFERENCES, Layout, read_ratings
from alsoliked.sources.scratch import materialize
from alsoliked.sources.sinks import write_ratings
from alsoliked.sources.store import Snapshot, TableStore

# Output layout of ``reformat_exports``. Exported fields may be padded with any ASCII whitespace.
REFORMATTED_LAYOUT = Layout(
    PREFERENCES.separators, rating="optional", padding=ASCII_WHITESPACE
)


def reformat_exports(
    spark: SparkSession, source: str, output: str, delimiter: str | None = None
) -> DataFrame:
    """Rewrite exports as tab-separated files without headers and return their lines.

    ``delimiter`` is a regular expression. If omitted, it is inferred from each file's name.
    """
    with appearing_at_once(spark, output) as staging_path:
        raw_lines = read_lines(spark, source)
        lines = drop_header_rows(normalize_delimiters(raw_lines, delimiter))
        write_lines(lines, staging_path)
    return lines


def load_ratings(
    source: str,
    store: TableStore,
    layout: Layout = CSV,
    *,
    repeats: str = "max",
    strict: bool = False,
) -> DataFrame:
    """Overwrite the store's ``ratings`` table with validated records from rating files.

    Invalid lines are quarantined in the same store. In strict mode, they fail the job before any
    changes are made.
    """
    raw_ratings = read_ratings(store.spark, source, layout, None if strict else store)
    return store.replace("ratings", clean_ratings_with_counts(raw_ratings, repeats))


def index_ratings(
    source: str, store: TableStore, separator: str = "|", *, crlf: bool = False
) -> DataFrame:
    """Map the string ids in rating files to dense integer indices, in code point order.

    Writes the ``user_index`` and ``item_index`` lookup tables, the indexed ``ratings`` and the
    invalid lines.
    """
    layout = Layout((separator,), integer_ids=False, crlf=crlf)
    raw_ratings = read_ratings(store.spark, source, layout, store)
    ratings = indexed = materialize(
        clean_ratings(raw_ratings).toDF("user_key", "item_key", "rating")
    )
    with store.transaction() as txn:
        for key, index in (("user_key", "user_index"), ("item_key", "item_index")):
            indexed = lookup_join(
                indexed, txn.replace(index, dense_index(ratings, key, index)), key
            )
        columns = ("user_key", "item_key", "user_index", "item_index", "rating")
        return txn.replace("ratings", indexed.select(*columns))


def prepare_matrix(
    source: str,
    store: TableStore,
    min_preferences: int = 1,
    layout: Layout = PREFERENCES,
) -> DataFrame:
    """Build user and item vectors from preference files and return the stored matrix entries.

    Writes ``user_vectors``, ``item_vectors``, ``item_index``, the invalid lines and the
    ``n_users`` property to the store.
    """
    cleaned = materialize(
        clean_ratings(read_ratings(store.spark, source, layout, store))
    )
    ratings = materialize(filter_active_users(cleaned, min_preferences))
    with store.transaction() as txn:
        txn.replace("user_vectors", user_vector_blocks(ratings))
        txn.replace("item_vectors", item_vector_blocks(ratings))
        txn.replace("item_index", dense_index(ratings, "item_id", "item_index"))
        txn.properties["n_users"] = count_users(ratings).first().n_users
    return matrix_cells(store.snapshot())


def matrix_cells(snapshot: Snapshot) -> DataFrame:
    """Read a stored matrix as ratings with ``item_index``, per-user ``n_prefs`` and ``n_users``."""
    ratings = explode_user_vectors(snapshot.read("user_vectors"))
    return lookup_join(ratings, snapshot.read("item_index"), "item_id").select(
        *PAIR,
        "item_index",
        "rating",
        F.col("n_items").alias("n_prefs"),
        F.lit(snapshot.properties["n_users"]).cast("bigint").alias("n_users"),
    )


def write_split_files(split: DataFrame, output: str) -> DataFrame:
    """Write split ratings to ``<output>/train`` and ``<output>/test`` as pipe-separated lines."""
    with appearing_at_once(split.sparkSession, output) as staging_path:
        split = materialize(split)
        for subset in (TRAIN, TEST):
            write_ratings(
                split.where(F.col("subset") == subset), f"{staging_path}/{subset}"
            )
    return split


def write_split_tables(split: DataFrame, store: TableStore) -> DataFrame:
    """Write split ratings to the ``train`` and ``test`` tables."""
    split = materialize(split)
    with store.transaction() as txn:
        for subset in (TRAIN, TEST):
            txn.replace(subset, split.where(F.col("subset") == subset).drop("subset"))
    return split
