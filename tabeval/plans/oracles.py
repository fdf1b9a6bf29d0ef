"""Reference SQL for some reports, one ``.sql`` file per report in ``sql/``.

Each file states the report in plain SQL over the tables registered as views
under their own names; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
