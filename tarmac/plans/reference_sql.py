"""Reference SQL for the queries, used to test the Spark plans.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect) what one
query returns, over relations named like the stored tables plus
``prepared`` (the prepared flights, from ``sql/prepared_flights.sql``).  A
placeholder ``__OTHER_QUERY__`` stands for another query's SQL.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"__([A-Z0-9_]+)__")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "prepared_flights")


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return _PLACEHOLDER.sub(lambda m: _body(m.group(1).lower()), text)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """Self-contained SQL for one query over ``flights``, ``airlines``, ``airports`` and ``risks``."""
    prepared = _body("prepared_flights")
    body = _strip_comments(_body(name))
    head = f"WITH prepared AS (\n{prepared}\n)"
    if body[:5].upper() == "WITH ":
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"
