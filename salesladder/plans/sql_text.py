"""Expected-result SQL of the jobs, kept beside them as ``<job>.sql``.

Each file states in plain SQL (correlated subqueries over the tables,
registered as views under their own names) what one job returns with its
default parameters. The test suite runs them in DuckDB and compares the
Spark job with them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The expected-result SQL stored as ``<name>.sql`` next to the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
