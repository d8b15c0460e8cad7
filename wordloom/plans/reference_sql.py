"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each ``sql/<job>.sql`` file states what the job of that name returns, with
the input tables registered as views under their table names.  The tests
run both and compare rows; a job whose result is an estimate, or depends on
the time it ran, has no file.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(f[: -len(".sql")] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
