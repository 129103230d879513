"""Reference SQL for DuckDB: an independent statement of what a query returns.

Each ``plans/sql/<query>.sql`` file runs over the input tables registered as
views under their names (``arrivals``, ``demographics``, ``temperatures``,
``label_files``) and returns the same rows as the Spark query of that name.
The tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The reference SQL of one query."""
    return resources.files("starmart.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available_sql() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("starmart.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
