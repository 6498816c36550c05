"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("violations", "incidents", "predictions", "run_checkpoints", "tuning_results")


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v, digits):
    """Engine-neutral form: numbers as rounded floats, times as ISO text (midnight as a date)."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits) + 0.0
    return v


def rows(df: pd.DataFrame, columns, digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v if not (isinstance(v, float) and pd.isna(v)) else None, digits) for v in rec))
    return sorted(out, key=_sort_key)


def _sort_key(r):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in r)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, duck: pd.DataFrame, rel: float = 1e-7, columns=None):
    """Same multiset of rows; floats equal to a relative tolerance."""
    pdf = spark_df.toPandas()
    columns = list(columns or spark_df.columns)
    missing = [c for c in columns if c not in duck.columns]
    assert not missing, f"reference lacks columns {missing}"
    a, b = rows(pdf, columns), rows(duck, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
