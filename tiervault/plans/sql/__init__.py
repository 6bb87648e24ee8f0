"""Expected-result SQL for the jobs, one file per job, named after the job.

Each file is plain SQL over views named after the lake tables (``tier_events``,
``user_profiles``, ...). The test suite runs them with DuckDB and compares the results with
the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
