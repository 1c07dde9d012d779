"""Text and SequenceFile sinks. Writes are atomic and never overwrite existing output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.sources.files import appearing_at_once

_SEQUENCE_FILE_FORMAT = (
    "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
)
_TEXT_CLASS = "org.apache.hadoop.io.Text"


def format_lists(lists: DataFrame) -> DataFrame:
    """Format ``(user_id, items)`` lists as ``[item:score,...]``, with six decimal places."""
    entries = F.transform(
        "items", lambda item: F.format_string("%s:%.6f", item["item_id"], item["score"])
    )
    text = F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]"))
    return lists.select(F.col("user_id").cast("string"), text.alias("recommendations"))


def write_lists_text(lists: DataFrame, path: str) -> None:
    """Write one ``user<TAB>[item:score,...]`` line per user."""
    _write_text(
        format_lists(lists), _concat_columns("\t", "user_id", "recommendations"), path
    )


def write_lists_sequence_file(lists: DataFrame, path: str) -> None:
    """Write a Hadoop SequenceFile with user ids as text keys and their lists as text values."""
    with appearing_at_once(lists.sparkSession, path) as staging_path:
        # There is no DataFrame writer for this format.
        records = format_lists(lists).rdd.map(tuple)
        records.saveAsNewAPIHadoopFile(
            staging_path, _SEQUENCE_FILE_FORMAT, _TEXT_CLASS, _TEXT_CLASS
        )


def read_lists_sequence_file(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Read a recommendations SequenceFile as ``(user_id, n_items, recommendations)``."""
    records = spark.sparkContext.sequenceFile(path, _TEXT_CLASS, _TEXT_CLASS)
    return spark.createDataFrame(
        records, "user_id string, recommendations string"
    ).select(
        F.col("user_id").cast(id_type),
        F.size(F.split("recommendations", ",")).cast("bigint").alias("n_items"),
        "recommendations",
    )


LIST_WRITERS = {"text": write_lists_text, "sequencefile": write_lists_sequence_file}


def format_score_lines(ranked_items: DataFrame) -> DataFrame:
    """Format one user's recommendations as ``(score,item)`` lines, ordered by rank."""
    line = F.concat(F.lit("("), _concat_columns(",", "score", "item_id"), F.lit(")"))
    return ranked_items.orderBy("rank").select(line.alias("line"))


def write_score_lines(ranked_items: DataFrame, path: str) -> None:
    """Write the output of ``format_score_lines`` as text."""
    _write_text(format_score_lines(ranked_items), F.col("line"), path)


def write_similarities(similarities: DataFrame, path: str) -> None:
    """Write one ``item_a<TAB>item_b<TAB>similarity`` line per pair, at full precision."""
    _write_text(
        similarities, _concat_columns("\t", "item_a", "item_b", "similarity"), path
    )


def read_similarities(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_similarities``. Item ids must be integers."""
    schema = "item_a bigint, item_b bigint, similarity double"
    return spark.read.csv(path, schema=schema, sep="\t", mode="FAILFAST")


def write_ratings(ratings: DataFrame, path: str, separator: str = "|") -> None:
    """Write one ``user|item|rating`` line per rating."""
    _write_text(
        ratings, _concat_columns(separator, "user_id", "item_id", "rating"), path
    )


def write_id_list(ids: DataFrame, path: str) -> None:
    """Write one line of comma-separated ids per row, with nulls as empty fields."""
    _write_text(ids, _concat_columns(",", *ids.columns), path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a plain Parquet directory and read it back."""
    with appearing_at_once(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _concat_columns(separator: str, *column_names: str) -> Column:
    fields = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in column_names
    )
    return F.concat_ws(separator, *fields)


def _write_text(df: DataFrame, line: Column, path: str) -> None:
    with appearing_at_once(df.sparkSession, path) as staging_path:
        df.select(line).write.text(staging_path)
