"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the optimizer accurate
size statistics. Each application creates its own directory under ``spark.checkpoint.dir`` and
deletes only that directory when its JVM exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from alsoliked.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_stored_in_parts: WeakSet[DataFrame] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_temp_dir().name


@cache
def _get_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="alsoliked-", ignore_cleanup_errors=True)


def get_application_dir(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted when its JVM exits."""
    cache_key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    if cache_key not in _application_folders:
        app_dir = f"{cache_key[1]}/alsoliked-{uuid.uuid4().hex}"
        fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = app_dir
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{_scope.get() or get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Required for long-running streams."""
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(hadoop_path, True)


def write_table(rows: DataFrame, path: str, mode: str = "error") -> None:
    """Write Parquet with Zstandard, which compresses ids much better than the default codec."""
    rows.write.parquet(path, mode, compression="zstd")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once into a scratch table and read it back, using ``spark`` if given."""
    if spark is None and rows in _stored_in_parts:
        return rows
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "table")
    write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate scratch tables."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        rows = job()
        write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_parts(
    spark: SparkSession, job: Callable[[], Iterable[DataFrame]]
) -> DataFrame:
    """Like ``materialize_result``, for a job that yields one or more parts.

    Parts are written sequentially to limit the disk space used by shuffle files.
    """
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        for part in job():
            release_shuffles(spark)
            write_table(part, path, "append")
    release_shuffles(spark)
    materialized = spark.read.schema(part.schema).parquet(path)
    _stored_in_parts.add(materialized)
    return materialized


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark deletes unreferenced shuffle files.

    Spark cleans them up only after a GC, which an idle JVM may not run for half an hour.
    """
    spark.sparkContext._jvm.System.gc()


class RollingTable:
    """Materialized state of an iterative job. Only the latest iteration is retained."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``. The DataFrame returned by the previous call becomes unreadable."""
        spark = rows.sparkSession
        previous_path = self._path
        self._path = scratch_path(spark, "round")
        write_table(rows, self._path)
        if previous_path is not None:
            fs, hadoop_path = files.resolve_hadoop_path(spark, previous_path)
            fs.delete(hadoop_path, True)
        return spark.read.schema(rows.schema).parquet(self._path)
