"""Runnable jobs: each takes (spark, folder), reads the tables it needs from
the folder and returns the result DataFrame.

Where a job's answer can be stated in plain SQL, a `<job>.sql` file beside its
module holds that SQL (over views named after the tables), used by the tests
as an independent statement of what the job returns.
"""

from __future__ import annotations

from importlib import resources


def answer_sql(name: str) -> str:
    """SQL text of `<name>.sql` stored beside the job modules."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def answer_sql_names() -> list[str]:
    """Names of all jobs that have answer SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
