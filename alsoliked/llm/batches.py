"""Helpers for running NumPy kernels on table slices that fit in a Python worker's memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alsoliked.llm.ragged import Ragged
from alsoliked.workers import ship_package

# Kernels need a few dozen bytes of working memory per byte of text.
SLICE_BYTES = 3 << 20
SLICE_ROWS = 10_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def iter_slices(batch, max_rows: int = SLICE_ROWS) -> Iterator:
    """Halve an Arrow batch or array until each slice fits the size limits or is a single row."""
    if len(batch) > 1 and (len(batch) > max_rows or batch.nbytes > SLICE_BYTES):
        middle = len(batch) // 2
        yield from iter_slices(batch.slice(0, middle), max_rows)
        yield from iter_slices(batch.slice(middle), max_rows)
    elif len(batch):
        yield batch


def map_slices(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``kernel`` to each slice of ``df`` and return its output columns as a DataFrame."""
    return map_partitions(df, lambda slices: map(kernel, slices), schema, max_rows)


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Like ``map_slices``, for a kernel that keeps state across the slices of a partition."""
    build_table = _make_table_builder(df, schema)

    def apply_kernel(batches):
        for columns in kernel(
            part for batch in batches for part in iter_slices(batch, max_rows)
        ):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each group. The caller must bound the group size."""
    build_table = _make_table_builder(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: build_table(kernel(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_groups``, for two DataFrames cogrouped by ``keys``. Either side may be empty."""
    build_table = _make_table_builder(left, schema)
    groups = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return groups.applyInArrow(lambda lhs, rhs: build_table(kernel(lhs, rhs)), schema)


def map_column(
    column: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return an expression of ``return_type`` that applies ``kernel`` to slices of a column."""
    _prepare_workers(SparkSession.active())

    @F.arrow_udf(return_type)
    def run(values: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(part) for part in iter_slices(values)])

    # Spark would inline a deterministic UDF and re-evaluate it at every use of its result.
    return run.asNondeterministic()(column)


def column(table: pa.Table, name: str) -> pa.Array:
    """Return a table column as a single contiguous array."""
    return table[name].combine_chunks()


def decode_binary_column(blobs: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Decode a column of binary values into one concatenated array of ``dtype``."""
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    return Ragged.from_strings(blobs).values.copy().view(dtype)


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and cap the Arrow batch size unless it is already configured.

    The default batch is 10,000 rows, and that many documents take hundreds of megabytes in a worker.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def _make_table_builder(
    df: DataFrame, schema: str | StructType
) -> Callable[[Columns], pa.Table]:
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return lambda columns: pa.table(list(columns), schema=arrow_schema)
