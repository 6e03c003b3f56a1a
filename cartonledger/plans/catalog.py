"""Look up queries and their SQL equivalents by name."""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

from pyspark.sql import DataFrame

AREAS = (
    "balance",
    "sales",
    "sheets",
    "workbooks",
    "stores",
    "audits",
    "analytics",
    "planning",
    "streams",
    "models",
)


def get_area_queries(area: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of one area, keyed by name."""
    module = importlib.import_module(f"{__package__}.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every ``.sql`` file, keyed by file stem."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for area in AREAS
        for file in files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    }


def build_sql_statement(name: str) -> str:
    """Build a single DuckDB statement that computes ``name`` from the input tables.

    A file's ``-- uses:`` line declares the SQL files it depends on, which are included as common table expressions.
    """
    sql_by_name = sql_files()
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = " ".join(
            re.findall(r"^-- uses: (.*)$", sql_by_name[current], re.MULTILINE)
        ).split()
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
