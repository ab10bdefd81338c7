"""SQL statements of what the jobs compute, kept beside the job code.

Each ``<query>.sql`` file in this folder states one job's result over the
landing tables registered as views under their table names, in DuckDB's
dialect. The tests run them as an independent second implementation.
"""

from __future__ import annotations

from importlib import resources


def result_sql(query: str) -> str | None:
    """The SQL text for ``query``, or None when the job has no SQL statement."""
    path = resources.files("ledgerflow.plans").joinpath(f"{query}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def queries_with_sql() -> list[str]:
    return sorted(p.name[: -len(".sql")] for p in resources.files("ledgerflow.plans").iterdir() if p.name.endswith(".sql"))
