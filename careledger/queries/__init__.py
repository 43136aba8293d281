"""Predefined queries. Each is a function that takes a Spark session and the directory of the raw tables.

A module's companion ``<module>_sql`` defines the equivalent DuckDB SQL, one constant per query. Those statements
are unoptimised reference implementations that the tests compare the queries against.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. To keep the outputs, call the jobs in
``careledger.plans`` and ``careledger.streaming`` with your own output directory.
"""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all public query functions in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        if not module_info.name.startswith("_") and not module_info.name.endswith(
            "_sql"
        ):
            module = importlib.import_module(f"{__name__}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if its result is approximate or produced by a model."""
    module_name = f"{query.__module__}_sql"
    if not importlib.util.find_spec(module_name):
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)
