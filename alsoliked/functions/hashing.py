"""Deterministic sampling hashes of user and item ids, independent of row order and partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sampling_hash(seed: int | str) -> Column:
    """Return the MD5 hex digest of ``<seed>:<user>:<item>``, a uniform pseudorandom sort key."""
    id_cols = (F.col(name).cast("string") for name in ("user_id", "item_id"))
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *id_cols))


def sampling_hash_int(seed: int | str, hex_digits: int) -> Column:
    """Return the sampling hash's leading digits as an integer in ``[0, 16 ** hex_digits)``."""
    return F.conv(F.substring(sampling_hash(seed), 1, hex_digits), 16, 10).cast(
        "bigint"
    )
