"""Checksums of token ids serialized as little-endian unsigned 32-bit integers."""

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from alsoliked.llm.batches import map_column
from alsoliked.llm.ragged import Ragged


def ids_sha256(ids: Column | str) -> Column:
    """Return the SHA-256 digest of the token ids as lowercase hexadecimal."""

    def hash_batch(lists: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(raw).hexdigest() for raw in _serialize_ids(lists)],
            pa.string(),
        )

    return map_column(ids, hash_batch, "string")


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of the token ids."""
    return map_column(ids, crc32_of_each, "bigint")


def crc32_of_each(lists: pa.Array) -> pa.Array:
    """Compute ``ids_crc32`` directly on an Arrow array, for use inside a kernel."""
    return pa.array([zlib.crc32(raw) for raw in _serialize_ids(lists)], pa.int64())


def _serialize_ids(lists: pa.Array) -> Iterator[bytes]:
    return (ids.astype("<u4").tobytes() for ids in Ragged.from_arrow(lists))
