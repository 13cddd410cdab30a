"""Expected-result SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<name>.sql`` file beside the operator modules states what the query of that
name returns, over the raw tables registered as views under their own names.  A
file may read other expected results by name (``FROM monthly_billing``); those
are spliced in as common table expressions, so every statement returned here is
self-contained.  The tests run them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

import re
from importlib import resources

_READS = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)", re.IGNORECASE)


def _raw_sql() -> dict[str, str]:
    folder = resources.files("tidemark.operators")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            text = "\n".join(l for l in entry.read_text().splitlines() if not l.startswith("--"))
            out[entry.name[: -len(".sql")]] = text.strip()
    return out


def _dependencies(name: str, sql: dict[str, str], seen: list[str]) -> None:
    for ref in _READS.findall(sql[name]):
        if ref in sql and ref != name and ref not in seen:
            _dependencies(ref, sql, seen)
            seen.append(ref)


def compose(name: str, sql: dict[str, str]) -> str:
    """The statement for ``name`` with every expected result it reads as a CTE."""
    deps: list[str] = []
    _dependencies(name, sql, deps)
    body = sql[name]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{sql[d]}\n)" for d in deps)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    sql = _raw_sql()
    return {name: compose(name, sql) for name in sorted(sql)}
