"""Query registry, built from the public functions of the query packages."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmart.queries import (
    demand,
    feed,
    health,
    inbox,
    ingest,
    mart,
    meter,
    predictions,
    quality,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    feed,
    ingest,
    meter,
    inbox,
    mart,
    quality,
    health,
    reports,
    demand,
    streams,
    predictions,
)


def get_named_queries() -> dict[str, Query]:
    """Map each query's name to its function."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
