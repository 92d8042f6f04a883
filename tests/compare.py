"""Helpers that compare a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["digit_images", "pixel_cells", "digit_labels", "model_weights", "model_exports", "feature_dumps"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _hashable(x):
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(float(v) if v is not None else None for v in x)
    return x


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    df = df[columns].copy()
    for c in columns:
        first = df[c].dropna().iloc[0] if df[c].notna().any() else None
        if isinstance(first, datetime.date) and not isinstance(first, datetime.datetime):
            df[c] = pd.to_datetime(df[c])
        if df[c].dtype == object and len(df) and isinstance(df[c].dropna().iloc[0] if df[c].notna().any() else None, (list, tuple, np.ndarray)):
            df[c] = df[c].map(_hashable)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    exact = [c for c in columns if not pd.api.types.is_float_dtype(df[c])]
    floats = [c for c in columns if pd.api.types.is_float_dtype(df[c])]
    order = exact + floats
    return df.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same_rows(spark_df, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-12) -> None:
    """Equal multisets of rows; floats within a tolerance."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = _normalise(got, columns)
    e = _normalise(expected, columns)
    for c in columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = a.astype(float).to_numpy()
            bv = b.astype(float).to_numpy()
            ok = np.isclose(av, bv, rtol=rtol, atol=atol, equal_nan=True) | (av == bv)
            assert ok.all(), f"column {c}: {np.count_nonzero(~ok)} values differ, e.g. {av[~ok][:3]} vs {bv[~ok][:3]}"
        else:
            left = a.astype(object).where(a.notna(), None).tolist()
            right = b.astype(object).where(b.notna(), None).tolist()
            left = [x.item() if hasattr(x, "item") else x for x in left]
            right = [x.item() if hasattr(x, "item") else x for x in right]
            assert left == right, f"column {c} differs"
