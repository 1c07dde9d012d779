"""Replay an archived table as a sequence of batches in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alsoliked.validation import require_positive


def split_into_batches(
    df: DataFrame, order_col: Column, n_deliveries: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by ascending ranges of a non-null numeric column."""
    require_positive(n_deliveries=n_deliveries)
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
    if upper_bounds is None:
        return [df]
    batch_index = sum(
        ((order_col > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [df.where(batch_index == i) for i in range(n_deliveries)]
