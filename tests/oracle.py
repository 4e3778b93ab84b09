"""Compare a Spark job with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = [
    "districts", "schools", "report_lines", "indicators", "assessments", "language_extract", "language_fields",
    "leaders", "survey_responses", "survey_items", "grade_spans", "locales",
    "contact_list", "corrections", "report_deliveries", "extract_lines",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        f = float(v)
        return round(f, digits) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    return v


def rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, sql: str, root: str, digits: int = 6) -> tuple[bool, str]:
    """(ok, message): equal columns and equal rows as multisets."""
    expected = duck(root).execute(sql).df()
    actual = spark_df.toPandas()
    if list(actual.columns) != list(expected.columns):
        return False, f"columns differ: spark={list(actual.columns)} sql={list(expected.columns)}"
    a, e = rows(actual, digits), rows(expected, digits)
    if a == e:
        return True, f"{len(a)} rows equal"
    sa, se = set(a), set(e)
    only_a = [r for r in a if r not in se][:5]
    only_e = [r for r in e if r not in sa][:5]
    return False, f"rows differ: spark={len(a)} sql={len(e)}\n  only spark: {only_a}\n  only sql: {only_e}"
