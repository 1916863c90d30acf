"""Independent DuckDB statements of what some jobs return.

Each ``sql/<job>.sql`` file states, over the input tables registered as views
under their own names, the rows the job of the same name must return.  The
tests compare the Spark job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
