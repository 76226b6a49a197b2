"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``<query>.sql`` file beside the query code reads the raw tables as
views named after them. A ``{staging}`` marker stands for the common table
expressions that type the raw tables exactly as the staging relations do.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def staging_ctes() -> str:
    return (HERE / "staging_relations.sql").read_text().strip()


def reference_sql(name: str) -> str:
    text = (HERE / f"{name}.sql").read_text()
    return text.replace("{staging}", staging_ctes()).strip()


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(HERE.glob("*.sql"))
            if p.stem != "staging_relations"}
