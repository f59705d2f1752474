"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file holds a DuckDB query over the input tables,
registered as views under their table names. The test suite runs both the
Spark job and the SQL on small data and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map each query name to its reference SQL text."""
    folder = resources.files("threadlens.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
