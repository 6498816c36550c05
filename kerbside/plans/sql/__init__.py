"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each ``<name>.sql`` file is one query over the raw tables registered as
views under their own names.  A line ``-- include: <fragment>`` pulls in
the common table expressions of ``<fragment>.cte.sql``.  The test suite runs
these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.M)


def _fragment(name: str, seen: list[str]) -> None:
    if name in seen:
        return
    text = open(os.path.join(_HERE, f"{name}.cte.sql")).read()
    for dep in _INCLUDE.findall(text):
        _fragment(dep, seen)
    seen.append(name)


def load(name: str) -> str:
    """The full SQL text of query ``name`` with its fragments expanded into one WITH clause."""
    body = open(os.path.join(_HERE, f"{name}.sql")).read()
    seen: list[str] = []
    for dep in _INCLUDE.findall(body):
        _fragment(dep, seen)
    ctes = []
    for frag in seen:
        text = _INCLUDE.sub("", open(os.path.join(_HERE, f"{frag}.cte.sql")).read()).strip()
        ctes.append(text.rstrip(","))
    body = _INCLUDE.sub("", body).strip()
    if not ctes:
        return body
    for start in ("WITH RECURSIVE ", "WITH "):
        if body.upper().startswith(start):
            return start + ",\n".join(ctes) + ",\n" + body[len(start):]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.endswith(".cte.sql"))
