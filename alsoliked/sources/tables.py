"""Explicit schemas and readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

_LINE_SCHEMA = "line_id bigint, file_name string, line string"
_PAIR_SCHEMA = "user_id bigint, item_id bigint"

FEED_SCHEMA = (
    f"event_id bigint, {_PAIR_SCHEMA}, rating double, withdrawn boolean, "
    "rated_at timestamp, received_at timestamp"
)

SCHEMAS = {
    "ratings": f"{_PAIR_SCHEMA}, rating double, rated_at timestamp",
    "holdout_ratings": f"{_PAIR_SCHEMA}, rating double",
    "rating_feed": FEED_SCHEMA,
    "target_users": "user_id bigint",
    "eligible_items": "item_id bigint",
    "deny_pairs": _PAIR_SCHEMA,
    "allow_pairs": _PAIR_SCHEMA,
    "csv_lines": _LINE_SCHEMA,
    "preference_lines": _LINE_SCHEMA,
    "export_lines": _LINE_SCHEMA,
    "pipe_train_lines": _LINE_SCHEMA,
    "pipe_test_lines": _LINE_SCHEMA,
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rating events from Parquet files as they arrive in ``path``."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
