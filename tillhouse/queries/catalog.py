"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    cleaning,
    history,
    landing,
    marts,
    monitoring,
    publishing,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            landing,
            cleaning,
            quality,
            history,
            marts,
            publishing,
            monitoring,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
