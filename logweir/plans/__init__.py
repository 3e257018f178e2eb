"""Predefined queries over a directory of the standard tables.

Every public function takes ``(spark, data_dir)``, then any optional settings, and returns a
DataFrame. A query that runs a job creates a new working directory for it and returns the job's
output. The ``*_sql`` modules hold DuckDB reference queries for the default settings, which the
tests compare against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_PLAN_MODULES = (
    "catalog",
    "deliveries",
    "devices",
    "groups",
    "log",
    "patients",
    "payments",
    "traffic",
    "users",
    "vehicles",
    "words",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _PLAN_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
