"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ("title_feed", "film_metadata", "film_locations", "theatre_list", "video_stats", "video_category", "feed_manifest")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) - (v.utcoffset() or pd.Timedelta(0))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return rows_of([r.asDict() for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(data, columns)
