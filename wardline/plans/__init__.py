"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

They connect the operators and jobs to the tables in `wardline.sources.tables`. Queries that write
output use a new workspace in the cluster's shared directory, never the data directory, and return
the written data.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardline.plans import (
    detection,
    feed,
    hunting,
    ingest,
    models,
    store,
    streams,
    tuning,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in (ingest, detection, tuning, hunting, store, feed, streams, models)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
