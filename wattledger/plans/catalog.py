"""Finding queries, and their statements in SQL, by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_PACKAGES = ("ingest", "loads", "analyses", "dashboard", "studies", "streams")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every query, each a function of a session and a snapshot folder."""
    modules = [
        import_module(f"{__package__}.{area}.queries") for area in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_sql_statements() -> dict[str, str]:
    """DuckDB statements over a snapshot's tables, for the queries that SQL can express."""
    return {
        name: build_sql_statement(name)
        for name in get_named_queries()
        if name in _read_sql_files()
    }


def build_sql_statement(name: str) -> str:
    """The statement in `<name>.sql`, with those in its lines `-- uses: a, b` as tables."""
    text = _read_sql_files()[name]
    lines = re.findall(r"^-- uses: (.+)$", text, re.MULTILINE)
    tables = [
        f"{used} AS (\n{build_sql_statement(used)})"
        for line in lines
        for used in line.split(", ")
    ]
    return f"WITH {', '.join(tables)}\nSELECT * FROM (\n{text})\n" if tables else text


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in QUERY_PACKAGES
        for file in resources.files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    }
