"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables
registered as views under their names. Tests run the SQL and the job and compare."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def query(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
