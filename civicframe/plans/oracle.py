"""Reference SQL for the jobs, for DuckDB over the same tables.

Each ``<name>.sql`` file beside the job modules states in plain SQL what the
job of that name returns; the tests run it over the tables (registered as
views under their names) and compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
