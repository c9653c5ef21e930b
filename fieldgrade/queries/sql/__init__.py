"""Reference DuckDB SQL for each query, written for clarity rather than scale.

A ``{{name}}`` placeholder expands to a subquery from the file of that name, here or in ``parts/``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a self-contained SQL statement that reads from views named after the input tables."""
    return expand_sql_file(next(_SQL_DIR.rglob(f"{name}.sql")))


def expand_sql_file(path: Path) -> str:
    """Read a SQL file and recursively inline its placeholders as subqueries."""
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
