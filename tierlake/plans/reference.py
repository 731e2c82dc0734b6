"""Reference SQL of the jobs, in DuckDB's dialect, kept beside the jobs as
``sql/<job>.sql``.  Each states what its job returns over the raw tables
(registered under their table names), so a job can be checked against an
independent engine."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    return (SQL_DIR / f"{job}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
