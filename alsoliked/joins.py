"""Join strategy hints based on row counts, for when file sizes would mislead the optimizer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if it is small, or a sort-merge join otherwise.

    ``n_rows`` is an upper bound on the table's row count.
    """
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")
