"""Conversion of raw exports with various delimiters to tab-separated lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alsoliked.functions.fields import ASCII_WHITESPACE
from alsoliked.sources.ratings import HEADER_FIELD

# Delimiter regex for each file extension.
DELIMITERS = {".dat": "::", ".txt": " +"}
DEFAULT_DELIMITER = ","


def normalize_delimiters(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Replace each delimiter with a tab and strip trailing ASCII whitespace.

    ``delimiter`` is a Java regular expression. If omitted, it is inferred from each file's
    extension. Delimiters inside quoted fields are replaced too.
    """
    tsv_line = F.regexp_replace(
        "line", DEFAULT_DELIMITER if delimiter is None else delimiter, "\t"
    )
    if delimiter is None:
        for extension, pattern in DELIMITERS.items():
            has_extension = F.col("file_name").endswith(extension)
            tsv_line = F.when(
                has_extension, F.regexp_replace("line", pattern, "\t")
            ).otherwise(tsv_line)
    return lines.withColumn("line", F.rtrim(tsv_line, F.lit(ASCII_WHITESPACE)))


def drop_header_rows(lines: DataFrame, first_field: str = HEADER_FIELD) -> DataFrame:
    """Drop tab-separated lines whose first field equals ``first_field``, anywhere in the input."""
    return lines.where(F.substring_index("line", "\t", 1) != first_field)
