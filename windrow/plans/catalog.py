"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from windrow.plans import (
    article_streams,
    articles,
    changelogs,
    estimates,
    lateness,
    steps,
    texts,
    ticks,
    topics,
)

Query = Callable[[SparkSession, str], DataFrame]
QUERY_MODULES = (
    articles,
    article_streams,
    changelogs,
    topics,
    ticks,
    lateness,
    texts,
    estimates,
    steps,
)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
