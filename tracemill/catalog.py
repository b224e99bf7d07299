"""Catalog of named queries, discovered from the package's ``query_NAME(spark, trace_dir)`` functions."""

import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PREFIX = "query_"
_PACKAGES = [
    "tracemill.plans",
    "tracemill.jobs",
    "tracemill.streaming",
    "tracemill.models",
]


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for package in map(import_module, _PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name))
            queries |= {
                name.removeprefix(_PREFIX): members[name]
                for name in members
                if name.startswith(_PREFIX)
            }
    return queries


def load_query_sql(query: Query) -> str | None:
    """Load the query's DuckDB reference SQL from ``NAME.sql`` next to its module, or return None if it has none."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{query.__name__.removeprefix(_PREFIX)}.sql"
    return (
        expand_sql(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{folder/name}}`` with the contents of that ``.sql`` file in the package."""

    def resolve_include(match: re.Match) -> str:
        return expand_sql(
            (resources.files("tracemill") / f"{match[1]}.sql").read_text(
                encoding="utf-8"
            )
        )

    return re.sub(r"\{\{([\w/]+)\}\}", resolve_include, sql)
