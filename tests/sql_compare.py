"""Running a query's SQL in DuckDB over the same tables, and comparing rows."""

from __future__ import annotations

import collections
import datetime
import math
import os
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parents[1] / "sparktally" / "plans" / "sql"
TABLES = ["films", "raters", "movie_ratings", "rating_drops", "book_lines"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
