"""Jobs over whole tables, and the plain SQL that states what several of them return."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """SQL (DuckDB dialect, tables as views under their own names) for job `name`, if any."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
