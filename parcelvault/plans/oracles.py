"""Reference SQL for DuckDB stating what each query returns, used to test the Spark jobs.

Each ``sql/<query>.sql`` file is an independent statement of a query's
result over the extracts registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
