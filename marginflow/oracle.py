"""Reference SQL of the queries, for checking results with an independent engine.

Each ``<query>.sql`` file beside the operator modules states in plain SQL
(DuckDB dialect, input tables as views under their own names) what the
query of the same name returns.  A file whose first line is ``-- Uses: a, b``
builds on the results of those queries, which it reads as tables.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ("marginflow.operators", "marginflow.sources", "marginflow.plans")
USES = "-- Uses: "


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out: dict[str, str] = {}
    for pkg in SQL_PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return {name: whole_sql(name, out) for name in sorted(out)}


def whole_sql(name: str, texts: dict[str, str]) -> str:
    """One query's SQL with those it uses put in front, so that it runs over the input tables alone."""
    first, _, rest = texts[name].partition("\n")
    if not first.startswith(USES):
        return texts[name]
    parts = ", ".join(f"{used} AS (\n{whole_sql(used, texts)}\n)" for used in first[len(USES):].split(", "))
    return f"WITH {parts}\n{rest}"
