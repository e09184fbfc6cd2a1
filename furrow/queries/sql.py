"""Load the SQL equivalents of the jobs, which run in DuckDB over views of the input tables."""

from __future__ import annotations

import re
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Map statement names to the SQL files in this package and any extra folders."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def load_statement(name: str, *extra_folders: Path) -> str:
    """Return the named statement with its dependencies prepended as CTEs.

    A `{{name}}` placeholder inlines another statement as a subquery, so an enclosing `WITH`
    clause can override its input tables.
    """
    files = sql_files(*extra_folders)
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = files[cte_name].read_text(encoding="utf-8")
        for relation in _RELATION_PATTERN.findall(body):
            if relation in files and relation not in cte_bodies:
                add_cte(relation)
        cte_bodies[cte_name] = _INCLUDE_PATTERN.sub(
            lambda match: f"({load_statement(match[1], *extra_folders)})", body
        )

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
