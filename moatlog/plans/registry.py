"""Registry of plans and the reference SQL queries that define their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PLAN_MODULES = (
    "ingest",
    "extraction",
    "enrichment",
    "rollups",
    "storage",
    "hunting",
    "dashboards",
    "detection",
    "models",
    "streams",
)

_PLANS_DIR = Path(__file__).parent
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_MACRO_CALL = re.compile(r"\{(\w+)\(([^{}]*)\)\}")


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in PLAN_MODULES
    ]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_queries() -> dict[str, str]:
    """Return a self-contained DuckDB query for each plan that has a ``.sql`` file in its package.

    A file declares its dependencies on shared queries in ``terms/`` with a ``-- uses: a, b`` directive, and
    calls macros as ``{name(argument)}``. In a macro's file, ``$1`` is the placeholder for the argument.
    """
    sql_paths = (
        path
        for module_name in PLAN_MODULES
        for path in sorted((_PLANS_DIR / module_name).glob("*.sql"))
    )
    return {path.stem: expand_sql(path.read_text("utf-8")) for path in sql_paths}


def _read_shared_query(name: str) -> str:
    return (_PLANS_DIR / "terms" / f"{name}.sql").read_text("utf-8")


def _resolve_shared_queries(sql: str) -> dict[str, str]:
    """Return the shared queries that ``sql`` transitively depends on, in dependency order."""
    queries: dict[str, str] = {}
    for name in (
        name for line in _USES_DIRECTIVE.findall(sql) for name in line.split(", ")
    ):
        queries |= {
            **_resolve_shared_queries(_read_shared_query(name)),
            name: _read_shared_query(name),
        }
    return queries


def expand_sql(sql: str) -> str:
    if queries := _resolve_shared_queries(sql):
        ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in queries.items())
        sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})"
    while _MACRO_CALL.search(sql):
        sql = _MACRO_CALL.sub(
            lambda match: f"(\n{_read_shared_query(match[1]).replace('$1', match[2])})",
            sql,
        )
    return sql
