"""Helpers to compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "product_batches",
    "customer_batches",
    "sale_header_batches",
    "sale_line_batches",
    "ingestion_state",
    "api_responses",
]


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    # Money compares exactly, though the SQL gives it as a plain number.
    return con.execute(sql.replace("AS DOUBLE)", "AS DECIMAL(38,4))")).fetchall()


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return v.normalize()  # exact, whatever the number of places
    if isinstance(v, float):
        return None if math.isnan(v) else decimal.Decimal(repr(round(v, 8))).normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(x) for x in v)
    return v


def norm_rows(rows) -> list[tuple]:
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
