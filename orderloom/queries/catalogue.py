"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    ingestion,
    loads,
    maintenance,
    modelling,
    quality,
    reports,
    streams,
)

QUERY_MODULES = (ingestion, modelling, loads, maintenance, quality, reports, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
