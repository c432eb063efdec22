"""Reference SQL shipped beside the jobs.

Some jobs have a plain-SQL statement of what they return, over the landed
tables as views named ``raw_prices``, ``universe_pages``, ``vendor_frames``
and ``load_lines``.  The statements are written for DuckDB, an independent
engine, which makes them a check of the Spark jobs rather than a copy.

A statement may read another statement's result by its name (for example
``FROM build_risk_signals``); :func:`reference_sql` inlines those as common
table expressions, so every returned statement stands alone.  Files whose
name starts with ``_`` are shared building blocks, not queries.
"""

from __future__ import annotations

import re
from importlib import resources


def _folder():
    return resources.files("downside.plans").joinpath("sql")


def _names() -> list[str]:
    return sorted(p.name[:-4] for p in _folder().iterdir() if p.name.endswith(".sql"))


def available() -> list[str]:
    """Queries that have reference SQL."""
    return [n for n in _names() if not n.startswith("_")]


def _body(name: str) -> str:
    text = _folder().joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _deps(name: str, known: list[str]) -> list[str]:
    body = _body(name)
    return [n for n in known if n != name and re.search(rf"\b{re.escape(n)}\b", body)]


def reference_sql(name: str) -> str:
    """A standalone DuckDB statement for query ``name``."""
    known = _names()
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        for d in _deps(n, known):
            if d in stack:
                raise ValueError(f"reference SQL cycle through {d}")
            if d not in order:
                visit(d, stack + (d,))
                order.append(d)

    visit(name, (name,))
    if not order:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name)}\n)"
