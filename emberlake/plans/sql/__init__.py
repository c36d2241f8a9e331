"""SQL restatements of the jobs, in DuckDB's dialect, used to check results independently.

Each file is named after the job whose result it states and reads the input tables as views
named after the tables (``lake_incidents``, ``incident_rows``, ``lake_objects``, ...).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stating the result of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def statements() -> dict[str, str]:
    """Every job name with its SQL statement."""
    root = resources.files(__package__)
    return {p.name[:-4]: p.read_text() for p in sorted(root.iterdir(), key=lambda p: p.name)
            if p.name.endswith(".sql")}
