"""Comparison helpers: Spark results against SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

RAW_TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
              "erp_loc_a101", "erp_px_cat_g1v2")


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(raw_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    sales = os.path.join(raw_dir, "crm_sales_details.parquet")
    con.execute(f"SET VARIABLE sales_path = '{sales}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return ("v", v) if v is not None else ("null",)


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, drop=()):
    rel = con.sql(sql)
    cols = [c for c in rel.columns if c not in drop]
    data = rel.fetchall()
    idx = [rel.columns.index(c) for c in cols]
    return cols, [tuple(r[i] for i in idx) for r in data]


def same_rows(a_rows, b_rows, ordered=False):
    """Multiset (or ordered) equality with floats compared to six decimals."""
    na = [tuple(_norm(v) for v in r) for r in a_rows]
    nb = [tuple(_norm(v) for v in r) for r in b_rows]
    if not ordered:
        na.sort(key=repr)
        nb.sort(key=repr)
    return na == nb


def diff(a_rows, b_rows, limit=5):
    na = {repr(tuple(_norm(v) for v in r)) for r in a_rows}
    nb = {repr(tuple(_norm(v) for v in r)) for r in b_rows}
    return sorted(na - nb)[:limit], sorted(nb - na)[:limit]
