"""Checking a job against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = [
    "shopping_rows", "shopping_topic", "order_rows", "order_topic", "archived_orders",
    "customer_rows", "source_state_totals",
]


def duckdb_result(tables_dir: str, sql: str):
    """Run ``sql`` in an in-process DuckDB with the tables as views; a pandas frame."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return float(v)
    return v


def normalised_rows(pdf) -> list[tuple]:
    """Rows with comparable values, sorted (order-insensitive)."""
    import pandas as pd

    rows = []
    for rec in pdf.itertuples(index=False):
        rows.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist") and pd.isna(x)) else x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, reference_pdf) -> str | None:
    """None when the Spark result equals the reference; else a short reason."""
    got = spark_df.toPandas()
    if list(got.columns) != list(reference_pdf.columns):
        return f"columns differ: {list(got.columns)} vs {list(reference_pdf.columns)}"
    a, b = normalised_rows(got), normalised_rows(reference_pdf)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            if all(_close(p, q) for p, q in zip(x, y)):
                continue
            return f"first difference: {x} vs {y}"
    return None


def _close(p, q) -> bool:
    if isinstance(p, float) and isinstance(q, float):
        return math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-9)
    return p == q
