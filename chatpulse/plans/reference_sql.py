"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each query's SQL is its own file in `sql/`, named after the query, over the
stored tables registered as views under their own names. Tests run the SQL
and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
