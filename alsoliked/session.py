"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates several hundred classes, and iterations and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions come from the cluster config."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()
