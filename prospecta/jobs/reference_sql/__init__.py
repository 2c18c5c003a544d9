"""Reference SQL (DuckDB dialect) stating what some jobs return, used by the tests.

Each file is named after the job it describes and reads the source tables as views
under their table names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
