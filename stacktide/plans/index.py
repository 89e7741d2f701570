"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stacktide.plans import (
    estimates,
    labelling,
    learning,
    loading,
    network,
    repos,
    scraping,
    store,
    streams,
    trends,
)

QUERY_MODULES = (
    scraping,
    loading,
    labelling,
    store,
    trends,
    repos,
    streams,
    estimates,
    network,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
