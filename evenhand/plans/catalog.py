"""Registry of the built-in jobs and the reference SQL that defines their results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame

from evenhand.plans import (
    disparities,
    ingest,
    modelling,
    monitoring,
    parity,
    predictions,
    preparation,
    rates,
    report,
    scores,
)

JOB_MODULES = (
    report,
    ingest,
    preparation,
    rates,
    parity,
    scores,
    disparities,
    predictions,
    modelling,
    monitoring,
)

# CTEs shared by the reference queries. Each may depend on those listed before it.
SHARED_VIEWS = ("audited", "valid", "export_lines", "export_records", "model_pairs")

_SQL_DIR = files("evenhand.plans") / "sql"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules that take ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


@cache
def definitions() -> dict[str, str]:
    """Return the reference DuckDB query for each job that can be expressed in SQL.

    The queries read views named after the tables. They are written for clarity rather than scale,
    as an independent check of the Spark code.
    """
    sql_files = (entry for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql"))
    queries = {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }
    return {name: _with_shared_views(queries[name]) for name in sorted(queries)}


def _with_shared_views(query: str) -> str:
    for view in reversed(SHARED_VIEWS):
        if re.search(rf"\b(FROM|JOIN) {view}\b", query):
            view_sql = (_SQL_DIR / "views" / f"{view}.sql").read_text("utf-8")
            query = f"WITH {view} AS (\n{view_sql})\nSELECT * FROM (\n{query})\n"
    return query
