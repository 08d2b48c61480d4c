"""Reference SQL (DuckDB dialect) stating what each analysis returns.

Each file is named after the analysis it specifies and reads the shop's
tables as views under their own names. The tests run these statements with
DuckDB and compare their rows with the Spark results; they are written
independently of the DataFrame code (plain joins and distinct counts).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL of one analysis."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every analysis that has reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
