"""End-to-end jobs: each reads the stored tables from a folder and returns a DataFrame.

Some jobs have a expected-result statement in DuckDB SQL next to their code
(``<job>.sql``), written over views named like the stored tables. It states
the job's result independently of the Spark plan and is used to test it.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str | None:
    """The DuckDB statement that computes the job ``name``'s result, if there is one."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def expected_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
