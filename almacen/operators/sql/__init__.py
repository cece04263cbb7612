"""Reference SQL for the reports, in the DuckDB dialect, over views named after
the stored tables.  The test suite runs each statement on the same Parquet
files and compares it with the Spark result."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL statement saved as `<name>.sql` beside this module."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
