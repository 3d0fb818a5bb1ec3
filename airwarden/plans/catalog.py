"""Discovery of the named queries and their SQL definitions."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from airwarden.plans import (
    alerting,
    breaches,
    climate,
    feeds,
    learning,
    rules,
    sensors,
    tuning,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    alerting,
    windows,
    rules,
    feeds,
    breaches,
    sensors,
    climate,
    tuning,
    learning,
)


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def is_resumable(query: Query) -> bool:
    return "work" in inspect.signature(query).parameters


def get_sql_definition(query: Query) -> str | None:
    """Return the query's DuckDB SQL over views named after the archive's tables, or ``None`` if it has none.

    The SQL omits non-deterministic columns, such as random keys.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_ctes = (resources.files(__package__) / "shared_views.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH {shared_ctes}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
