"""Registry of predefined queries by name, for the command line and notebooks."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "operators",
    "sources",
    "plans",
    "quality",
    "reports",
    "products",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the queries of all sales-related packages, keyed by name."""
    modules = [import_module(f"tillroll.{package}.queries") for package in _PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions that require exactly ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        param.name for param in parameters if param.default is inspect.Parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
