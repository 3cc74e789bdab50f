"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalised(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for name in df.columns:
        column = df[name].reset_index(drop=True)
        if pd.api.types.is_float_dtype(column):
            out[name] = column.round(6)
        elif column.dtype == object:
            out[name] = column.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        else:
            out[name] = column.astype("Int64") if pd.api.types.is_integer_dtype(column) else column
    return out


def _comparable(column: pd.Series) -> pd.Series:
    return column.astype(object).map(lambda v: "\0NULL" if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)) else v)


def assert_same_rows(spark_df, sql: str, data_dir: str, tolerance: float = 1e-6) -> None:
    """Same column names and the same multiset of rows (doubles within a tolerance)."""
    expected = duckdb_result(data_dir, sql)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _normalised(actual)
    e = _normalised(expected)
    keys = list(a.columns)
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    e = e.sort_values(keys, na_position="first").reset_index(drop=True)
    for name in keys:
        left, right = a[name], e[name]
        if pd.api.types.is_float_dtype(left) or pd.api.types.is_float_dtype(right):
            l = left.astype(float).to_numpy()
            r = right.astype(float).to_numpy()
            same = np.isclose(l, r, rtol=tolerance, atol=tolerance, equal_nan=True)
            assert same.all(), f"{name}: {l[~same][:5]} vs {r[~same][:5]}"
        else:
            diff = _comparable(left) != _comparable(right)
            assert not diff.any(), f"{name}: {left[diff].head().tolist()} vs {right[diff].head().tolist()}"
