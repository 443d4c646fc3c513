"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file sits beside the module that implements the query
and reads the tables as views named after them (stories, comments,
checkpoints, tech_aliases, bronze_posts, search_pages, ...).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
