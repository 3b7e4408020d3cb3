"""DuckDB SQL stating what some queries return, used to check them.

Each ``sql/<query>.sql`` file runs over the same tables registered as views
under their table names.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("tessera.plans").joinpath("sql").iterdir() if p.name.endswith(".sql"))


def text(query: str) -> str:
    return resources.files("tessera.plans").joinpath("sql").joinpath(f"{query}.sql").read_text(encoding="utf-8")
