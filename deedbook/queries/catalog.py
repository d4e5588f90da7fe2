"""Registry of queries by name, and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from deedbook.queries import (
    audits,
    estimates,
    layers,
    reports,
    serving,
    streams,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (layers, updates, streams, serving, audits, reports, estimates)

_SHARED_SQL = "shared_steps"


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the reference DuckDB SQL over the input tables for each query with an exact expected result.

    The SQL favours readability over performance and shares no code with the queries; the tests compare the results.
    """
    files = [
        file
        for file in (resources.files(__package__) / "sql").iterdir()
        if file.name.endswith(".sql")
    ]
    statements = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    shared_sql = statements.pop(_SHARED_SQL)
    return {
        name: f"{shared_sql}\nSELECT * FROM (\n{body})"
        for name, body in sorted(statements.items())
    }
