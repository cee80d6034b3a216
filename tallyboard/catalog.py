"""The ready-made queries by name, and the plain SQL that states their results."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
"""A function of a session and a data folder, named ``<name>_query``."""

_QUERY_PACKAGES = ("plans", "jobs", "streaming", "models", "examples")
_QUERY_SUFFIX = "_query"


def discover_queries() -> dict[str, Query]:
    """Every query of the library, by name."""
    found = {}
    for package in (import_module(f"tallyboard.{name}") for name in _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            found |= {
                name: members[name] for name in members if name.endswith(_QUERY_SUFFIX)
            }
    return {name.removesuffix(_QUERY_SUFFIX): query for name, query in found.items()}


def plain_sql(query: Query) -> str | None:
    """A DuckDB statement with the same result, from ``sql/`` beside the query, if there is one."""
    statement = (
        files(query.__module__)
        / "sql"
        / f"{query.__name__.removesuffix(_QUERY_SUFFIX)}.sql"
    )
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
