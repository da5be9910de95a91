"""Registry of the built-in queries and their equivalent DuckDB SQL."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLAN_SUBPACKAGES = (
    "exports",
    "loggers",
    "models",
    "quality",
    "samples",
    "series",
    "sheets",
    "store",
    "workbooks",
)
_PACKAGES = (
    *(f"tilth.plans.{subpackage}" for subpackage in _PLAN_SUBPACKAGES),
    "tilth.streaming",
)
_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "shared_sql"


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [importlib.import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_duckdb_sql() -> dict[str, str]:
    """Load the SQL of every query with a ``<name>.sql`` next to its module. The SQL reads views named after the tables.

    A first line ``-- uses: a, b`` includes the files of those names in ``shared_sql`` as CTEs.
    ``a as b`` substitutes ``a`` for ``b``, including within shared files that depend on ``b``.
    """
    module_paths = {
        name: Path(inspect.getfile(inspect.unwrap(query)))
        for name, query in discover_queries().items()
    }
    sql_paths = {
        name: module_path.with_name(f"{name}.sql")
        for name, module_path in module_paths.items()
    }
    return {
        name: prepend_shared_sql(path.read_text("utf-8"))
        for name, path in sql_paths.items()
        if path.exists()
    }


def prepend_shared_sql(sql: str) -> str:
    """Prepend the shared CTEs named in the statement's ``-- uses:`` header, along with their dependencies."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        uses_match = re.match(r"-- uses: (.*)", statement)
        for tokens in map(str.split, uses_match[1].split(",") if uses_match else ()):
            if tokens[-1] not in ctes:
                dependency_sql = (_SHARED_SQL_DIR / f"{tokens[0]}.sql").read_text(
                    "utf-8"
                )
                collect_dependencies(dependency_sql)
                ctes[tokens[-1]] = dependency_sql

    collect_dependencies(sql)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql
