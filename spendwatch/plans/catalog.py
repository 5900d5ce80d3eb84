"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spendwatch.plans import (
    detection,
    enrichment,
    loading,
    profiling,
    quality,
    review,
    streams,
    vendors,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loading,
        enrichment,
        detection,
        review,
        profiling,
        quality,
        vendors,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
