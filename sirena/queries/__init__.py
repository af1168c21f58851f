"""Built-in queries over a folder of Parquet tables: ``query(spark, data_dir) -> DataFrame``.

Queries that write tables or reports also take an ``output_dir``, which defaults to a scratch folder on
shared storage. A ``*_SQL`` constant next to a query is an independent reference implementation in DuckDB SQL
over the same tables. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_HELPER_MODULES = ("inputs", "sql")


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if module.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
