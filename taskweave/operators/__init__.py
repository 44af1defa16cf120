"""DataFrame-in, DataFrame-out jobs over the task hierarchy.

``sql/`` holds, for many jobs, a DuckDB statement of the same result over
the raw tables (one view per table); the tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def statement(name: str) -> str:
    """The DuckDB statement of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every DuckDB statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
