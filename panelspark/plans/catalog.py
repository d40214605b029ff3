"""Look up the predefined queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from panelspark.plans import (
    analysis,
    categories,
    entities,
    exploration,
    extraction,
    inspection,
    loading,
    quality,
    series,
    streams,
    trends,
    views,
)

TOPICS = (
    extraction,
    inspection,
    loading,
    views,
    analysis,
    series,
    entities,
    categories,
    trends,
    quality,
    exploration,
    streams,
)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in topic order."""
    return {
        name: function
        for topic in TOPICS
        for name, function in vars(topic).items()
        if inspect.isfunction(function)
        and function.__module__ == topic.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return a DuckDB statement over the input tables for each query that has reference SQL.

    Each statement includes its ``sql/shared`` dependencies as common table expressions.
    """
    shared_sql = _read_sql("sql/shared")

    def resolve_dependencies(sql: str) -> list[str]:
        referenced = [
            name
            for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql)
            if name in shared_sql
        ]
        return [
            dep
            for name in referenced
            for dep in (*resolve_dependencies(shared_sql[name]), name)
        ]

    def build_statement(sql: str) -> str:
        ctes = [
            f"{name} AS (\n{shared_sql[name]})"
            for name in dict.fromkeys(resolve_dependencies(sql))
        ]
        return (
            "WITH "
            + ",\n".join([*ctes, f"result AS (\n{sql})"])
            + "\nSELECT * FROM result"
        )

    return {name: build_statement(sql) for name, sql in _read_sql("sql").items()}


def _read_sql(folder: str) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(files(__package__).joinpath(folder).iterdir(), key=str)
        if entry.name.endswith(".sql")
    }
