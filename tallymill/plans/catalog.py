"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    classifiers,
    clustering,
    connections,
    feeds,
    files,
    numbers,
    ratings,
    recommenders,
    streams,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    text,
    numbers,
    files,
    feeds,
    clustering,
    ratings,
    recommenders,
    connections,
    classifiers,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
