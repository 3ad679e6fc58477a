"""Reference SQL for queries whose result SQL can state, one ``.sql`` file per
query in ``cosim/plans/sql``; the tests compare each query with its SQL."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
