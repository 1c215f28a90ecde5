"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(root):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{root}/{f}'")
    return con


def _value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        # whole numbers are compared as such: a column of integers with nulls arrives as floats
        return None if math.isnan(v) else int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.date()) if v == v.normalize() else str(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and not hasattr(v, "__len__"):
        return _value(v.item())
    if hasattr(v, "__len__") and not isinstance(v, str):
        return tuple(_value(x) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)[:26] if hasattr(v, "hour") else v.isoformat()
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(
        (tuple("\0" if x is None else str(x) for x in (_value(v) for v in r)) for r in df.itertuples(index=False))
    )


def assert_same(spark_df, con, sql: str) -> None:
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    for c in want.columns:
        if str(want[c].dtype).startswith("datetime64"):
            want[c] = want[c].astype(object)
    g, w = rows(got), rows(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    assert g == w, f"first differences: {sorted(set(g) - set(w))[:3]} vs {sorted(set(w) - set(g))[:3]}"
