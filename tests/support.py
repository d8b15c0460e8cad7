"""Helpers for comparing Spark results with DuckDB results and plain Python."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("plot_lines", "movie_tsv", "character_tsv", "stop_terms", "editor_log", "session_lines", "feed_lines")


def norm(v):
    """A hashable form of a value from Spark or DuckDB (structs become tuples)."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(df) -> Counter:
    """Multiset of normalised rows of a Spark DataFrame."""
    return Counter(norm(r) for r in df.collect())


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every input table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> Counter:
    return Counter(norm(r) for r in con.execute(sql).fetchall())


def write_table(spark, pdf_rows, schema, path: str) -> None:
    """Write rows as one Parquet table folder."""
    spark.createDataFrame(pdf_rows, schema).coalesce(1).write.mode("overwrite").parquet(path)
