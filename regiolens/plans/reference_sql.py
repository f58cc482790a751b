"""Reference SQL for the jobs, for checking them with an independent engine.

Each job with a fixed result has ``sql/<job>.sql``: one SELECT over the model
expressed as common table expressions (``sql/model.sql``) on the raw register
tables, for DuckDB with each raw table registered as a view under its name.
``@query(other)`` inside a file stands for another job's SELECT as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@query\((\w+)\)")


def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return _INCLUDE.sub(lambda m: f"(\n{_body(m.group(1))}\n)", text)


def model_ctes() -> str:
    """The model's common table expressions (without the leading WITH)."""
    return (SQL_DIR / "model.sql").read_text(encoding="utf-8").strip()


def query_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "model")


def query_sql(name: str) -> str:
    """The standalone DuckDB statement computing job ``name`` from the raw tables."""
    return f"WITH\n{model_ctes()}\nSELECT * FROM (\n{_body(name)}\n) AS result"
