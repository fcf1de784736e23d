"""Registry of the queries that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

AREAS = [
    "sources",
    "extract",
    "plans",
    "graphson",
    "maintenance",
    "streaming",
    "search",
    "analytics",
    "network",
    "learning",
]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in the `queries` module of each subpackage in `AREAS`, keyed by name."""
    modules = [import_module(f"foliograph.{area}.queries") for area in AREAS]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }


def public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
