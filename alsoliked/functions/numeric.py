"""Safe arithmetic and rounding helpers for reproducible rankings."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Rankings and thresholds round to nine decimals to mask differences from Spark's summation order.
RANKING_SCALE = 1e9
ZERO_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def safe_divide_arrays(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide two arrays element-wise, returning 0 where the denominator is 0."""
    return np.divide(
        numerator, denominator, out=np.zeros(len(numerator)), where=denominator != 0
    )


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def pair_count(size: Column) -> Column:
    """Return the number of unordered pairs among ``size`` elements."""
    return F.shiftright(size * (size - 1), 1)


def zero_if_negligible(value: Column) -> Column:
    """Replace near-zero values, such as floating-point cancellation error, with exactly 0."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def ranking_value(value: Column) -> Column:
    """Scale a value by ``RANKING_SCALE`` and round it for comparison at nine decimals."""
    return F.rint(value * RANKING_SCALE)


def desc_rounded(name: str) -> Column:
    """Return a descending sort expression for a column rounded to nine decimals."""
    return ranking_value(F.col(name)).desc()


def meets_threshold(name: str, threshold: float) -> Column:
    """Check whether a column, rounded to nine decimals, is at least ``threshold``."""
    return ranking_value(F.col(name)) / RANKING_SCALE >= threshold
