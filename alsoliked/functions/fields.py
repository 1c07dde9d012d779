"""Strict parsing of text fields. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from alsoliked.functions.numeric import is_finite

ASCII_WHITESPACE = " \t\r\n\x0b\x0c"

# Spark's casts also accept padding, type suffixes and hexadecimal, so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a finite decimal number with optional sign, fraction and exponent."""
    number = field.try_cast("double")
    return F.when(field.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(char if char.isalnum() else "\\" + char for char in text)
