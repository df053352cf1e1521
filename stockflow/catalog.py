"""Registry of queries that can be run by name on a folder of raw feeds."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "stockflow.sources",
    "stockflow.plans",
    "stockflow.models",
    "stockflow.jobs",
    "stockflow.streaming",
)


@cache
def queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module in ``PACKAGES``, keyed by name."""
    packages = map(import_module, PACKAGES)
    modules = [
        info.name
        for pkg in packages
        for info in pkgutil.walk_packages(pkg.__path__, f"{pkg.__name__}.")
    ]
    return {
        name: function
        for module in modules
        if module.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
