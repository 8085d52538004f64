"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.queries import (
    charts,
    dimensions,
    estimates,
    feed,
    films,
    health,
    hourly,
    layouts,
    models,
    page_views,
    quality,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOBS = (feed, charts, dimensions, layouts, hourly, streams)
_REPORTS = (quality, films, page_views, runs, health, estimates, models)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_JOBS, *_REPORTS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and inspect.signature(function).return_annotation is DataFrame
}
