"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries import (
    features,
    hit_reports,
    ingestion,
    learning,
    monitoring,
    nightly,
    scoring,
    serving,
    shoppers,
    streams,
)

QUERY_MODULES = (
    ingestion,
    hit_reports,
    features,
    nightly,
    scoring,
    serving,
    shoppers,
    monitoring,
    learning,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
