"""Registry of built-in queries.

Each package has a ``queries`` module whose functions take a SparkSession and a dataset directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "marts",
    "quality",
    "plans",
    "sources",
    "operators",
    "analytics",
    "attribution",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in `PACKAGES` order."""
    modules = [import_module(f"channelbook.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
