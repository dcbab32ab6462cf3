"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` returning a DataFrame.

Each query loads its input tables and calls the library; queries that write tables use a new directory
under ``spark.checkpoint.dir``. Where the result can be expressed in SQL, the ``<QUERY>_SQL`` constant next to
the function is an independent reference implementation in DuckDB SQL, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "rows",
    "medallion",
    "updates",
    "returns",
    "quality",
    "repairs",
    "monitoring",
    "revenue",
    "products",
    "customers",
    "baskets",
    "models",
    "streams",
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
