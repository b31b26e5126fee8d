"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables use a new directory under ``spark.checkpoint.dir``. Each module has a ``_sql``
counterpart with an independent DuckDB reference implementation, and the tests compare their results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "collection",
    "enrichment",
    "catalog",
    "index",
    "schedule",
    "themes",
    "music",
    "episodes",
    "streams",
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in (import_module(f"{__name__}.{name}") for name in _QUERY_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
