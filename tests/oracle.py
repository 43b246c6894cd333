"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def _norm(v):
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if not hasattr(v, "hour") else v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def compare(spark_df, expected: pd.DataFrame, key: list[str], rel=1e-7, abs_=1e-7) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(expected.columns)}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs {len(expected)}")
    rows_g = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False)),
                    key=lambda r: tuple(str(r[got.columns.get_loc(k)]) for k in key))
    rows_e = sorted(([_norm(v) for v in r] for r in expected.itertuples(index=False)),
                    key=lambda r: tuple(str(r[expected.columns.get_loc(k)]) for k in key))
    for rg, re_ in zip(rows_g, rows_e):
        for c, a, b in zip(got.columns, rg, re_):
            if not _close(a, b, rel, abs_):
                problems.append(f"{c}: {a!r} vs {b!r} in row {rg[:3]}")
                break
        if len(problems) > 10:
            break
    return problems
