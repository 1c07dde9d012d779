"""Arithmetic on short dense vectors stored as arrays of doubles."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product, or null if either vector is null."""
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def aggregate_elementwise(
    agg_func: Callable[[Column], Column], col_name: str, size: int
) -> Column:
    """Aggregate a vector column element-wise with ``agg_func``, such as ``F.avg``."""
    return F.array(*(agg_func(F.col(col_name)[index]) for index in range(size)))
