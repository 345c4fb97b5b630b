"""SQL statements (DuckDB dialect) of what some jobs compute, used to test them.

Each ``<name>.sql`` file is a complete query over the raw tables registered as
views under their own names. ``{clean_sales}`` inside a file is replaced by the
text of ``clean_sales.sql``.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    if "{clean_sales}" in text:
        text = text.replace("{clean_sales}", statement("clean_sales"))
    return text


def oracle_statements() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return {n: statement(n) for n in names}
