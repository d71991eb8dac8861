"""Plain SQL statements of what some queries return, one ``<query>.sql`` file each.

They are written for an embedded SQL engine over the same tables registered as
views under their table names, and serve as independent statements of the
results the Spark plans must produce.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text of one query."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Every query with a SQL statement, by name."""
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")}
