"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from alsoliked.queries import (
    evaluation,
    graphs,
    jobs,
    learned,
    maintenance,
    preparation,
    recommendations,
    reports,
    similarities,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    preparation,
    reports,
    similarities,
    recommendations,
    evaluation,
    maintenance,
    streams,
    graphs,
    learned,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
