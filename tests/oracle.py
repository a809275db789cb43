"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif s.dtype == object:
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = not isinstance(a, tuple) and bool(pd.isna(a))
    b_null = not isinstance(b, tuple) and bool(pd.isna(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, key=None) -> None:
    got = _normalise(spark_df.toPandas())
    exp = _normalise(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    cols = list(got.columns)

    sort_cols = list(key) if key else cols

    def keyed(frame):
        return frame[sort_cols].astype(str).agg("\x1f".join, axis=1)

    got = got.assign(__k=keyed(got)).sort_values("__k").drop(columns="__k").reset_index(drop=True)
    exp = exp.assign(__k=keyed(exp)).sort_values("__k").drop(columns="__k").reset_index(drop=True)
    for c in cols:
        for i, (a, b) in enumerate(zip(got[c].tolist(), exp[c].tolist())):
            assert _same(a, b, rel, abs_), f"column {c} row {i}: {a!r} != {b!r}"
