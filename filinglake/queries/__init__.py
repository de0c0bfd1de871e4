"""Every job and report, exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` is a read-only dataset as described in :mod:`filinglake.sources.dataset`. Queries that
write tables use a new scratch warehouse and return rows read back from it.

Most modules have a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as
the reference implementation.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

QUERY_MODULES = (
    "loading",
    "documents",
    "models",
    "quality",
    "explorer",
    "maintenance",
    "analytics",
    "streams",
    "learning",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every query module, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
