"""Deterministic, size-bounded sampling for model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OVERSAMPLING_FACTOR = 1.2
_EXTRA_ROWS = 100


def hash_sample(df: DataFrame, key: str, size: int, n_rows: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, ordered by hash.

    ``n_rows`` is the row count of ``df``. Keys must be unique.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    # Prefilter most rows, or every task would send a full sample to the global limit.
    candidates = df.where(
        unit_hash * n_rows <= _OVERSAMPLING_FACTOR * size + _EXTRA_ROWS
    )
    return candidates.orderBy(unit_hash, key).limit(size)
