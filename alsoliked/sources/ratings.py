"""Rating file layouts, parsing, validation and quarantine."""

import reprlib
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alsoliked.functions.fields import escape_regex, parse_integer, parse_number
from alsoliked.sources.lines import read_lines, strip_bom_and_cr
from alsoliked.sources.store import TableStore

HEADER_FIELD = "userId"
VALID = "valid"
INVALID_LINES = "invalid_lines"

# Default rating for a preference with no explicit value.
IMPLICIT_RATING = 1.0

_COMMON_SEPARATORS = set(",;|\t")
# Up to 18 digits always fit in a 64-bit integer.
_DIGITS = "[0-9]{1,18}+"


class InvalidLineError(ValueError):
    """Raised when a line is invalid and no quarantine is configured."""


@dataclass(frozen=True)
class Layout:
    """Options for parsing a line's leading user, item and rating fields. Extra fields are ignored.

    ``separators`` are literal strings and quotes are ordinary characters. ``padding`` is trimmed
    from numbers, while string ids are read verbatim. With ``crlf`` a line may end in a carriage
    return and start with a byte order mark, as in files written on Windows.
    """

    separators: tuple[str, ...] = (",",)
    integer_ids: bool = True
    rating: Literal["required", "optional", "ignored"] = "required"
    padding: str = " "
    crlf: bool = False

    def __post_init__(self) -> None:
        if not self.separators or not all(self.separators):
            raise ValueError(
                "a layout needs at least one separator, and none may be empty"
            )

    def without_ratings(self) -> "Layout":
        """Return a copy of this layout for boolean data, ignoring all fields after the ids."""
        return replace(self, rating="ignored")


CSV = Layout()
PREFERENCES = Layout(separators=(",", "\t"), rating="optional")
PIPE = Layout(separators=("|",), integer_ids=False)


def parse_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` and ``status`` to ``(file_name, line)`` rows.

    The status is valid if both ids and the rating parse. Otherwise it is the first match among
    blank, header, short, bad_id and bad_rating.
    """
    separator, *alt_separators = layout.separators
    text = line = strip_bom_and_cr(F.col("line")) if layout.crlf else F.col("line")
    for alt_separator in alt_separators:
        text = F.replace(text, F.lit(alt_separator), F.lit(separator))
    tokenized = _with_columns_evaluated_once(
        lines, _fields=F.split(text, escape_regex(separator), 4)
    )

    user, item, rating = (F.get("_fields", position) for position in range(3))
    parsed = _with_columns_evaluated_once(
        tokenized,
        user_id=_parse_id(user, layout),
        item_id=_parse_id(item, layout),
        rating=_rating(rating, layout),
    )
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    status = (
        F.when(has_ids & F.col("rating").isNotNull(), VALID)
        .when(_trim_padding(line, layout) == "", "blank")
        .when(_trim_padding(user, layout) == HEADER_FIELD, "header")
        .when(F.size("_fields") < (3 if layout.rating == "required" else 2), "short")
        .when(~has_ids, "bad_id")
        .otherwise("bad_rating")
    )
    return parsed.withColumn("status", status).drop("_fields")


def valid_ratings(parsed: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, rating)`` for every valid line, including duplicates."""
    return parsed.where(F.col("status") == VALID).select("user_id", "item_id", "rating")


def invalid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid lines as ``(file_name, line, reason)``.

    A regex fast path accepts nearly all lines of a well-formed file, so only the rest are parsed.
    """
    lines_to_parse = lines.where(~_is_valid_fast_path(layout))
    rejected = parse_lines(lines_to_parse, layout).where(F.col("status") != VALID)
    return rejected.select("file_name", "line", F.col("status").alias("reason"))


def quarantine_or_raise(
    invalid_df: DataFrame, quarantine: TableStore | None, table: str = INVALID_LINES
) -> None:
    """Write invalid lines to a quarantine table, or raise on the first if no quarantine is set."""
    if quarantine is not None:
        quarantine.replace(table, invalid_df)
        return
    for row in invalid_df.take(1):
        raise InvalidLineError(
            f"{row.file_name}: {row.reason} line {reprlib.repr(row.line)}"
        )


def read_ratings(
    spark: SparkSession,
    path: str,
    layout: Layout = CSV,
    quarantine: TableStore | None = None,
    quarantine_table: str = INVALID_LINES,
) -> DataFrame:
    """Read valid lines as ``(user_id, item_id, rating)``. Others raise unless quarantined."""
    lines = read_lines(spark, path)
    quarantine_or_raise(invalid_lines(lines, layout), quarantine, quarantine_table)
    return valid_ratings(parse_lines(lines, layout))


def _is_valid_fast_path(layout: Layout) -> Column:
    """Match lines in the most common valid format. Never matches an invalid line."""
    if not set(layout.separators) <= _COMMON_SEPARATORS or layout.padding.strip():
        return F.lit(False)
    sep = f"[{escape_regex(''.join(layout.separators))}]"
    end = r"\r?\z" if layout.crlf else r"\z"
    id_pattern = _DIGITS if layout.integer_ids else r"[\w.:@-]++"
    rating = rf"{sep}{_DIGITS}(?:\.{_DIGITS})?+(?:{sep}|{end})"
    suffixes = {
        "required": rating,
        "optional": f"{end}|{rating}",
        "ignored": f"{end}|{sep}",
    }
    return F.col("line").rlike(
        rf"\A{id_pattern}{sep}{id_pattern}(?:{suffixes[layout.rating]})"
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    # Spark inlines plain projections into every downstream filter, but not a generator's output.
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(fields)))


def _trim_padding(field: Column, layout: Layout) -> Column:
    return F.btrim(field, F.lit(layout.padding))


def _parse_id(field: Column, layout: Layout) -> Column:
    if layout.integer_ids:
        return parse_integer(_trim_padding(field, layout))
    return F.when(field != "", field)


def _rating(field: Column, layout: Layout) -> Column:
    if layout.rating == "ignored":
        return F.lit(IMPLICIT_RATING)
    text = _trim_padding(field, layout)
    if layout.rating == "required":
        return parse_number(text)
    return F.when(text != "", parse_number(text)).otherwise(IMPLICIT_RATING)
