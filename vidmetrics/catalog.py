"""Registry of named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from vidmetrics.models import queries as models
from vidmetrics.operators import queries as operators
from vidmetrics.plans import queries as jobs
from vidmetrics.reports import queries as reports
from vidmetrics.sources import queries as sources
from vidmetrics.streaming import queries as streams

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (jobs, sources, operators, reports, streams, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(NAMED_QUERIES[name]).splitlines()[0]
