"""Order-insensitive comparison of a Spark job result with its reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

BANK_TABLES = ("bank_transactions", "bank_accounts", "bank_customers", "delivery_lines", "transaction_feed")


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    for t in BANK_TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    if hasattr(v, "isoformat"):
        return ("4time", v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    return ("5text", str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return a[1] == b[1] or abs(a[1] - b[1]) <= 1e-9 * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def compare(spark_df, sf_dir: str, sql: str) -> list[str]:
    """Problems found; empty when equal as multisets (floats within 1e-9 relative)."""
    problems = []
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(sf_dir, sql)
    if list(s_cols) != list(d_cols):
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    key = lambda r: tuple((x[0], round(x[1], 6) if x[0] == "2num" else x[1:]) for x in r)
    s_sorted, d_sorted = sorted(s_rows, key=key), sorted(d_rows, key=key)
    bad = 0
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {a} vs sql {b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
