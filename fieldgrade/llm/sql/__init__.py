"""Reference implementations of corpus queries in DuckDB SQL, written for clarity, not scale."""

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the SQL for query ``name``, which reads from a view named ``documents``."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
