"""Reference SQL of the reports, for checking them against an independent engine.

Each report that can be stated in plain SQL has a ``<report>.sql`` file in this folder,
written for DuckDB over the source tables registered as views under their own names.
Placeholders ``$start``, ``$end`` and ``$account`` take the report parameters and
``$ws`` the white-space character class of ``crossledger.functions.text``; a placeholder
naming another SQL file in this folder is replaced by that query, so reports built on
another report reuse its SQL as a sub-query.
"""

from __future__ import annotations

import string
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def render_sql(name: str, **params) -> str:
    """The reference SQL of report ``name`` with parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    template = string.Template(text)
    from crossledger.functions.text import WHITESPACE_CLASS

    values = {"ws": WHITESPACE_CLASS}
    values.update({k: str(v) for k, v in params.items()})
    for placeholder in _placeholders(template):
        if placeholder not in values:
            values[placeholder] = "(" + render_sql(placeholder, **params) + ")"
    return template.substitute(values)


def _placeholders(template: string.Template) -> set[str]:
    names = set()
    for match in template.pattern.finditer(template.template):
        named = match.group("named") or match.group("braced")
        if named:
            names.add(named)
    return names
