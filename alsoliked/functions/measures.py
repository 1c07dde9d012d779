"""Item similarity measures, defined as formulas over the statistics of an item pair.

A measure is any function from ``PairStatistics`` to a column. Spark prunes the statistics that the
formula does not reference, so they are neither computed nor shuffled.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from alsoliked.functions.numeric import (
    safe_divide_arrays,
    safe_divide,
    zero_if_negligible,
)
from alsoliked.validation import require_choice

# A log-likelihood ratio below this is floating-point noise, so the items count as independent.
_MIN_LIKELIHOOD_RATIO = 1e-6


@dataclass(frozen=True)
class PairStatistics:
    """The columns available to a measure for items a and b.

    ``support`` and the ``sum_`` columns aggregate over common users, where x is a user's rating of
    a and y of b. ``count_``, ``total_`` and ``squares_`` are the count, sum and sum of squares of
    all of one item's ratings. ``n_users`` is the number of users in the full rating matrix.
    """

    support: Column
    sum_x: Column
    sum_y: Column
    sum_xx: Column
    sum_yy: Column
    sum_xy: Column
    count_a: Column
    count_b: Column
    total_a: Column
    total_b: Column
    squares_a: Column
    squares_b: Column
    n_users: Column


Formula = Callable[[PairStatistics], Column]


@dataclass(frozen=True)
class Measure:
    """A named similarity formula.

    Attributes:
        center_on: The id column by which ratings are grouped and mean-centered beforehand.
        common_order: Declares that all items rank neighbors whose only common user is the same
            user in the same order, or its reverse. This lets neighbor search skip generating all
            item pairs for a user whose history dominates the data.
        scale_free: Declares that the measure is invariant to multiplying all of an item's ratings
            by a positive number. Ratings whose squares would overflow or underflow are then
            rescaled first.
    """

    name: str
    formula: Formula
    center_on: str | None = None
    common_order: bool = False
    scale_free: bool = False

    def column(self) -> Column:
        """Build the formula's column expression for a table of pair statistics."""
        statistics = PairStatistics(
            *(F.col(field.name) for field in fields(PairStatistics))
        )
        return self.formula(statistics).cast("double")

    def inputs(self) -> set[str]:
        """Return the names of the statistics that the formula references."""
        tokens = re.findall(r"\w+", str(self.column()).lower())
        return {field.name for field in fields(PairStatistics)}.intersection(tokens)


MeasureLike = str | Measure | Formula


def cooccurrence(pair: PairStatistics) -> Column:
    """Return the number of users who rated both items."""
    return pair.support


def cosine(pair: PairStatistics) -> Column:
    """Compute cosine similarity over the full rating vectors, treating missing ratings as 0."""
    return cosine_from_sums(pair.sum_xy, pair.squares_a, pair.squares_b)


def cosine_corated(pair: PairStatistics) -> Column:
    """Compute cosine similarity over only the users who rated both items."""
    return cosine_from_sums(pair.sum_xy, pair.sum_xx, pair.sum_yy)


def cosine_from_sums(
    dot_product: Column, squares_a: Column, squares_b: Column
) -> Column:
    """Compute cosine similarity from a dot product and squared norms, or 0 for a zero vector."""
    squares_product = squares_a * squares_b
    norm_product = F.sqrt(squares_a) * F.sqrt(squares_b)
    # A single square root has less rounding error and gives exactly 1 for equal vectors, but its
    # argument can overflow or underflow.
    return safe_divide(
        dot_product,
        F.when(
            squares_product.between(1e-300, 1e300), F.sqrt(squares_product)
        ).otherwise(norm_product),
    )


def tanimoto(pair: PairStatistics) -> Column:
    """Compute the Tanimoto (Jaccard) coefficient of the two items' user sets."""
    return pair.support / (pair.count_a + pair.count_b - pair.support)


def city_block(pair: PairStatistics) -> Column:
    """Compute ``1 / (1 + d)``, where d counts the users who rated exactly one of the two items."""
    return 1.0 / (1 + pair.count_a + pair.count_b - 2 * pair.support)


def euclidean(pair: PairStatistics) -> Column:
    """Compute ``1 / (1 + d)``, where d is the Euclidean distance between full rating vectors."""
    squared_distance = pair.squares_a + pair.squares_b - 2 * pair.sum_xy
    return 1.0 / (1 + F.sqrt(F.greatest(squared_distance, F.lit(0.0))))


def loglikelihood(pair: PairStatistics) -> Column:
    """Compute the log-likelihood ratio of the co-occurrence (Dunning 1993), scaled to [0, 1)."""
    n_both, n_a, n_b, n_users = (
        count.cast("double")
        for count in (pair.support, pair.count_a, pair.count_b, pair.n_users)
    )
    n_not_a, n_not_b = n_users - n_a, n_users - n_b
    contingency_cells = (
        (n_both, n_a * n_b),
        (n_a - n_both, n_a * n_not_b),
        (n_b - n_both, n_not_a * n_b),
        (n_not_a - n_b + n_both, n_not_a * n_not_b),
    )
    llr = 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(F.try_divide(observed * n_users, marginal_product)),
        ).otherwise(0.0)
        for observed, marginal_product in contingency_cells
    )
    return F.when(llr < _MIN_LIKELIHOOD_RATIO, 0.0).otherwise(1 - 1 / (1 + llr))


def confidence(pair: PairStatistics) -> Column:
    """Compute the fraction of a's users who also rated b. Asymmetric, unlike the other measures."""
    return pair.support / pair.count_a


def shrunk_cosine(shrinkage: float) -> Measure:
    """Build a co-rated cosine measure shrunk towards 0 by ``support / (support + shrinkage)``."""

    def formula(pair: PairStatistics) -> Column:
        return cosine_corated(pair) * pair.support / (pair.support + shrinkage)

    return Measure(
        f"shrunk_cosine({shrinkage})", formula, common_order=True, scale_free=True
    )


def sql_measure(expression: str) -> Measure:
    """Build a measure from a Spark SQL expression over the fields of ``PairStatistics``."""
    return Measure(expression, lambda pair: F.expr(expression))


def _with_zero_tolerance(formula: Formula) -> Formula:
    return lambda pair: zero_if_negligible(formula(pair))


BUILT_IN_MEASURES = {
    measure.name: measure
    for measure in (
        Measure("cooccurrence", cooccurrence, common_order=True),
        Measure("confidence", confidence, common_order=True),
        Measure("cosine", cosine, common_order=True, scale_free=True),
        Measure("cosine_corated", cosine_corated, common_order=True, scale_free=True),
        Measure(
            "pearson",
            _with_zero_tolerance(cosine),
            center_on="item_id",
            scale_free=True,
        ),
        Measure(
            "adjusted_cosine",
            _with_zero_tolerance(cosine_corated),
            center_on="user_id",
            scale_free=True,
        ),
        Measure("tanimoto", tanimoto, common_order=True),
        Measure("loglikelihood", loglikelihood),
        Measure("city_block", city_block, common_order=True),
        Measure("euclidean", euclidean),
    )
}


def _array_cosine(
    dot_product: np.ndarray, squares_a: np.ndarray, squares_b: np.ndarray
) -> np.ndarray:
    squares_product = squares_a * squares_b
    norm_product = np.sqrt(squares_a) * np.sqrt(squares_b)
    return safe_divide_arrays(
        dot_product,
        np.where(
            (squares_product >= 1e-300) & (squares_product <= 1e300),
            np.sqrt(squares_product),
            norm_product,
        ),
    )


# NumPy equivalents of the formulas that have one. Purely arithmetic formulas are reused as is.
ARRAY_FORMULAS = {
    **{
        formula: formula for formula in (cooccurrence, confidence, tanimoto, city_block)
    },
    cosine: lambda pair: _array_cosine(pair.sum_xy, pair.squares_a, pair.squares_b),
    cosine_corated: lambda pair: _array_cosine(pair.sum_xy, pair.sum_xx, pair.sum_yy),
}


def resolve_measure(measure: MeasureLike) -> Measure:
    """Resolve a built-in name, formula or ``Measure`` to a ``Measure``; raise on anything else."""
    if isinstance(measure, Measure):
        return measure
    if callable(measure):
        return Measure(
            getattr(measure, "__qualname__", type(measure).__qualname__), measure
        )
    require_choice("similarity measure", measure, BUILT_IN_MEASURES)
    return BUILT_IN_MEASURES[measure]
