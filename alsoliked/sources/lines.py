"""Read and write directories of text files as ``(file_name, line)`` rows.

A logical file is either a plain file or a ``file_name=<name>`` partition directory of part files,
which lets tasks write one large file in parallel; a directory may contain both kinds. Lines are
split on line feeds. Carriage returns and byte order marks (BOMs) are preserved on every line,
except for a BOM at the start of a compressed file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.joins import with_join_hint
from alsoliked.sources.scratch import materialize

_BYTE_ORDER_MARK = "\ufeff"
_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_block_start")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPRESSED_FILE_PATTERN = r"(?i)\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, or recursively from a directory."""
    return restore_byte_order_marks(_scan(spark.read, path))


def read_normalized_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines without leading BOMs or trailing carriage returns; see ``strip_bom_and_cr``."""
    line = strip_bom_and_cr(F.col("line")).alias("line")
    return _scan(spark.read, path).select("file_name", line)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each file in a directory exactly once, in batches for ``restore_byte_order_marks``."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _scan(reader, path)


def restore_byte_order_marks(scanned: DataFrame) -> DataFrame:
    """Return the scanned ``(file_name, line)`` rows with each file's leading BOM restored.

    Spark's reader always strips a leading BOM. A first pass, which only sums line lengths, finds
    the files whose size exceeds that total by the size of a BOM.
    """
    lines = scanned.select("file_name", "line")
    bom_size = len(_BYTE_ORDER_MARK.encode())
    unread_bytes = F.max("file_size") - F.sum(F.octet_length("line") + 1)
    bom_files = (
        scanned.groupBy("file_path")
        .agg(unread_bytes.alias("unread"))
        # The difference is one byte smaller if the file has no trailing line feed.
        .where(F.col("unread").between(bom_size - 1, bom_size))
        .select("file_path")
    )
    if bom_files.isEmpty():
        return lines
    bom_files = materialize(
        bom_files.where(~F.col("file_path").rlike(_COMPRESSED_FILE_PATTERN))
    )
    n_files = bom_files.count()
    first_lines = materialize(
        scanned.withColumn("position", F.monotonically_increasing_id())
        .where(F.col("file_block_start") == 0)
        .join(with_join_hint(bom_files, n_files), "file_path", "left_semi")
        .groupBy("file_path", "file_name")
        .agg(F.min_by("line", "position").alias("line"))
        .select(*lines.columns)
    )
    matched_lines, unmatched_lines = (
        lines.join(with_join_hint(first_lines, n_files), lines.columns, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    restored_lines = first_lines.withColumn(
        "line", F.concat(F.lit(_BYTE_ORDER_MARK), "line")
    )
    return restored_lines.union(matched_lines.exceptAll(first_lines)).union(
        unmatched_lines
    )


def strip_bom_and_cr(line: Column) -> Column:
    """Strip a leading BOM and a trailing carriage return from a line."""
    return F.regexp_replace(line, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")


def write_lines(lines: DataFrame, path: str, *, append: bool = False) -> None:
    """Write ``(file_name, line)`` rows as text, partitioned by file name."""
    writer = lines.select("file_name", "line").write.mode(
        "append" if append else "error"
    )
    writer.partitionBy("file_name").text(path)


def _scan(reader, path: str) -> DataFrame:
    # Decode partition values twice: Spark escapes them on write, then reports the path as a URI.
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    is_partitioned = _percent_decode(parent_dir).startswith("file_name=")
    partition_value = F.substr(
        _percent_decode(_percent_decode(parent_dir)), F.lit(len("file_name=") + 1)
    )
    file_name = (
        F.when(~is_partitioned, _percent_decode(F.col("_metadata.file_name")))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(partition_value)
    )
    return (
        reader.schema("value string")
        .text(path, lineSep="\n", recursiveFileLookup=True)
        .select(
            file_name.alias("file_name"),
            F.col("value").alias("line"),
            *(f"_metadata.{name}" for name in _FILE_METADATA_FIELDS),
        )
    )


def _percent_decode(name: Column) -> Column:
    """Decode percent-encoded characters without converting plus signs to spaces."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
