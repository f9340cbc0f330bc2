"""Registry of built-in queries and file jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tagatlas.plans import (
    cases,
    comparisons,
    counts,
    estimates,
    feed,
    files,
    geography,
    graph,
    hashtags,
    live,
    maps,
    models,
    pages,
    reports,
    subscriptions,
    trends,
)


def _discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_plans(
    feed,
    live,
    hashtags,
    subscriptions,
    trends,
    counts,
    reports,
    pages,
    maps,
    cases,
    comparisons,
    geography,
    graph,
    estimates,
    models,
)
FILE_JOBS = _discover_plans(files)
