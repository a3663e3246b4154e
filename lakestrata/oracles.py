"""Reference SQL for the library's queries, as DuckDB text over views named after the raw tables.

Each ``plans/sql/{query}.sql`` states, in plain SQL, the result its query
must return. The test suite runs them with DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every query whose result SQL can state."""
    folder = resources.files("lakestrata.plans") / "sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
