"""Discover the built-in queries and look them up by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from ordersieve import plans


@cache
def _discover_queries() -> dict[str, Callable[..., DataFrame]]:
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.name.endswith("_sql"):
            continue
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = func
    return queries


def query_names() -> list[str]:
    """Return the sorted names of all public query functions in ``ordersieve.plans``."""
    return sorted(_discover_queries())


def find_query(name: str) -> Callable[..., DataFrame]:
    """Return the named query, a function of ``(spark, data_dir)``."""
    return _discover_queries()[name]
