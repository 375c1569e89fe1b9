"""DuckDB SQL stating what each query returns, over views named after the tables.

One ``<query>.sql`` file per query whose result SQL can state exactly; the
tests compare each query with its file.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """The SQL of every query, by query name."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
