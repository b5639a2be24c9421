"""Reference SQL (DuckDB dialect) stating what some jobs return, for tests.

Each statement reads the landed tables as views named after them. The statements live
as ``.sql`` files beside the library, one per job, named after what they compute.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files("vintagekit").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    folder = resources.files("vintagekit").joinpath("sql")
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
