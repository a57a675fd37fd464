"""Whole jobs over a folder of landed tables, one function per job.

Some jobs have a reference query in plain SQL beside their code
(``<job>.sql``); tests run it in DuckDB over the same tables and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL stored beside the job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
