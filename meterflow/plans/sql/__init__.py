"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state
directly over the landed tables; used to cross-check the Spark jobs."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored beside the jobs under ``name``.sql."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


NAMES = ("landing_delay_stats", "resolve_account_nodes", "dedupe_landed_responses")
