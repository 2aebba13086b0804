"""Predefined queries over a crawled network; `reachweave.sources.network` lists its tables.

Every query is a function that takes `(spark, folder)` and returns a DataFrame. Where the result can
be expressed in plain SQL, a reference statement in DuckDB's dialect is defined as a constant next to
the query. The library never runs it; the tests use it to verify the query's output.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "closure_jobs",
    "edge_lists",
    "relations",
    "stored_closures",
    "reach",
    "requests",
    "structure",
    "streams",
    "estimates",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name: the public functions defined in the modules of `QUERY_MODULES`."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
