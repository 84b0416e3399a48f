"""DuckDB SQL stating what some queries return, used to test them.

Each ``sql/<name>.sql`` file is a query over the raw tables registered as
views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[: -len(".sql")] for p in resources.files(__package__).joinpath("sql").iterdir() if p.name.endswith(".sql"))
