"""Predefined queries that run the library's jobs on a directory of exported source tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Queries that need stored tables build them
in a new directory under `spark.checkpoint.dir`. Where a result can be expressed in SQL, the
constant after the function holds an independent DuckDB reference query, and the tests compare
the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("faults", "inputs", "shared_sql")


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = {
        module_info.name for module_info in pkgutil.iter_modules(__path__)
    }.difference(_SUPPORT_MODULES)
    modules = (import_module(f"{__name__}.{name}") for name in sorted(module_names))
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
