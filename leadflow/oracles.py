"""Reference SQL of the jobs, for DuckDB over the same tables registered as views.

Each statement states what a job returns by a different method (per-row day
expansion instead of the date lookup, window ranking instead of struct maxima),
and the tests compare both engines on the same inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (Path(__file__).parent / "operators" / "sql", Path(__file__).parent / "streaming" / "sql")


def oracle_queries() -> dict[str, str]:
    """Statement text per job name. A streaming job's statement is its final result
    when the input arrives as one batch.

    A statement may read the statements in ``shared`` by name, like tables.
    """
    shared = {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("shared/*.sql"))}
    found = {}
    for path in (p for d in SQL_DIRS for p in sorted(d.glob("*.sql"))):
        sql = path.read_text()
        used = [f"{name} AS (\n{text})" for name, text in shared.items() if f"FROM {name}" in sql]
        found[path.stem] = f"WITH {', '.join(used)}\n{sql}" if used else sql
    return found
