"""Comparing a Spark result with rows from the reference SQL, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb


def duck_connection(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view of its name."""
    con = duckdb.connect()
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff_rows(spark_rows, sql_rows, limit: int = 5) -> str:
    """'' when both are the same multiset, otherwise a short description of the difference."""
    a, b = normalize_rows(spark_rows), normalize_rows(sql_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows {sum(a.values())}, sql rows {sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
