"""File system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise if the output path exists, since this library never overwrites a caller's files."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file."""
    with appearing_at_once(spark, path) as staging_path:
        fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


@contextmanager
def appearing_at_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for an atomic write, and rename it to ``path`` if the block succeeds."""
    require_absent(spark, path)
    staging_path = f"{path.rstrip('/')}.draft-{uuid.uuid4().hex}"
    yield staging_path
    require_absent(spark, path)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")
