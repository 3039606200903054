"""Query discovery, used to run a query by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blocktime.queries import dashboard, exploration, history, lookups, models, serving

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (history, exploration, lookups, models, serving, dashboard)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
