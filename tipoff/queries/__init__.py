"""Predefined queries. Each takes a session and a folder of source tables and returns a DataFrame.

Queries that write output use a new folder under `spark.checkpoint.dir`; to set the output path,
call the job in `tipoff.plans` or `tipoff.streaming` directly. Most modules have a `_sql` companion
with equivalent DuckDB queries, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "exploration",
    "quality",
    "features",
    "baseline",
    "contest",
    "brackets",
    "deliveries",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions keyed by name, in topic order."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
