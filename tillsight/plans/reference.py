"""Reference SQL of the queries, for checking them against an independent engine.

Each query with a statement of its result in SQL keeps it in a ``sql/`` folder
beside its code, named after the query. Statements over the prepared table
read it as ``tx``; ``reference_sql`` prefixes the prepared table's own SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

_ROOT = Path(__file__).resolve().parent.parent
_USES_TX = re.compile(r"\b(FROM|JOIN)\s+tx\b", re.IGNORECASE)


def sql_files() -> dict[str, Path]:
    """Every reference statement in the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.glob("*/sql/*.sql"))}


def reference_sql(name: str) -> str | None:
    """The complete statement for ``name``, or None if it has none."""
    path = sql_files().get(name)
    if path is None:
        return None
    text = path.read_text(encoding="utf-8").strip().rstrip(";")
    if _USES_TX.search(text) and name != "transactions":
        tx = sql_files()["transactions"].read_text(encoding="utf-8").strip().rstrip(";")
        text = f"WITH tx AS (\n{tx}\n)\n{_merge_with(text)}"
    return text


def _merge_with(text: str) -> str:
    """Join a statement's own WITH list onto the prefix written by ``reference_sql``."""
    body = re.sub(r"^(\s*--[^\n]*\n)*", "", text)
    if re.match(r"\s*WITH\b", body, re.IGNORECASE):
        return ", " + re.sub(r"^\s*WITH\s+", "", body, count=1, flags=re.IGNORECASE)
    return body
