"""Reference statements of the reports in plain SQL (DuckDB dialect).

Each report that can be stated in SQL has a ``<name>.sql`` file in ``sql/``.
A file may start with ``-- needs: a, b`` naming shared fragments (other
files in the folder) that it reads as common table expressions; ``${name}``
placeholders take the report's parameters.  The statements read the raw
tables under their own names (``cdr_feed``, ``change_feed``, ``tower_feed``,
``subscriber_snapshot``) and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

import re
import string
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    found = _NEEDS.search(text)
    return [n.strip() for n in found.group(1).split(",")] if found else []


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params: str) -> str:
    """The statement for ``name`` with its fragments inlined as a WITH clause."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = "\n".join(line for line in _read(name).splitlines()
                     if not line.lstrip().startswith("--")).strip()
    if order:
        ctes = ",\n".join(f"{n} AS (\n{_read(n).strip()}\n)" for n in order)
        if body[:5].upper() == "WITH ":
            body = f"WITH {ctes},\n{body[5:]}"
        else:
            body = f"WITH {ctes}\n{body}"
    return string.Template(body).safe_substitute(**params)
