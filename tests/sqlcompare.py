"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

from actuaria.sources.tables import SCHEMAS


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool) or isinstance(v, (str, dt.date)):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return float(v)
    return v


def _sort_key(r: tuple) -> tuple:
    # Floats sort by a coarse rounding so that summation-order noise cannot reorder rows.
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    return x == y


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=_sort_key)


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    exp = con.execute(sql).fetchdf()
    assert sorted(got.columns) == sorted(exp.columns)
    exp = exp[list(got.columns)]
    a, b = rows(got), rows(exp)
    assert len(a) == len(b)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not bad, bad[:3]
