"""Aggregate expressions that score a candidate from its ``(similarity, rating)`` rows."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from alsoliked.functions.numeric import safe_divide_arrays, safe_divide

ScoreRule = Callable[[], Column]


def weighted_mean() -> Column:
    """Average the user's ratings, weighted by similarity. Safe for negative similarities."""
    return safe_divide(
        F.sum(F.col("similarity") * F.col("rating")), F.sum(F.abs("similarity"))
    )


def signed_weighted_mean() -> Column:
    """Compute a variant of ``weighted_mean`` where negative similarities reduce the denominator."""
    return safe_divide(
        F.sum(F.col("similarity") * F.col("rating")), F.sum("similarity")
    )


def similarity_sum() -> Column:
    """Sum the similarities. Used for boolean preferences, whose weighted mean would always be 1."""
    return F.sum("similarity")


def weighted_sum() -> Column:
    """Sum the user's ratings, weighted by similarity."""
    return F.sum(F.col("similarity") * F.col("rating"))


# NumPy equivalents over similarities (s) and ratings (r), where group_sum sums by candidate.
ARRAY_RULES = {
    weighted_mean: lambda group_sum, s, r: safe_divide_arrays(
        group_sum(s * r), group_sum(abs(s))
    ),
    signed_weighted_mean: lambda group_sum, s, r: safe_divide_arrays(
        group_sum(s * r), group_sum(s)
    ),
    similarity_sum: lambda group_sum, s, r: group_sum(s),
    weighted_sum: lambda group_sum, s, r: group_sum(s * r),
}
