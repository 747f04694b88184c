"""DuckDB reference SQL for the jobs, used to test them against an independent engine.

Each file computes one result over the landed tables (registered as views under their names).
``silver_tables.sql`` holds the shared CTEs (silver tables and the line fact) that every body uses.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The complete statement ``WITH <silver tables> <body of name.sql>``.

    A body whose first statement line is a CTE (``name AS (``) extends the WITH list.
    """
    ctes = (_HERE / "silver_tables.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    first = next(line for line in body.splitlines() if line.strip() and not line.lstrip().startswith("--"))
    joiner = ",\n" if first.rstrip().endswith("AS (") else "\n"
    return f"WITH {ctes}{joiner}{body}"
