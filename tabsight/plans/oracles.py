"""Reference SQL (DuckDB dialect) that states what a job returns, used to test the jobs.

Each ``sql/<job>.sql`` file reads the raw tables by name (``bills``, ``quotes``, ...)
and returns the job's columns. NaN is turned into NULL explicitly, since DuckDB, like
Spark, orders NaN above every number.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("tabsight.plans") / "sql"
    out = {}
    for item in folder.iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
