"""Comparison of a Spark result with the expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _plain(v):
    if v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)  # DuckDB's frames hold dates as timestamps
    if hasattr(v, "asDict"):
        return _plain(v.asDict())
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return [_plain(x) for x in v]
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 0.01) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    numeric = [
        c
        for c in expected.columns
        if pd.api.types.is_numeric_dtype(expected[c]) and not pd.api.types.is_bool_dtype(expected[c])
    ]
    keys = [c for c in expected.columns if c not in numeric]

    def norm(df: pd.DataFrame) -> pd.DataFrame:
        out = df.copy()
        for c in keys:
            out[c] = out[c].map(lambda v: str(_plain(v)))
        for c in numeric:
            out[c] = pd.to_numeric(out[c], errors="coerce").astype(float)
        return out.sort_values(list(out.columns)).reset_index(drop=True)

    a, b = norm(actual), norm(expected)
    for c in keys:
        bad = a[c] != b[c]
        assert not bad.any(), f"{c}: {a.loc[bad.idxmax()].to_dict()} != {b.loc[bad.idxmax()].to_dict()}"
    for c in numeric:
        both_null = a[c].isna() & b[c].isna()
        diff = (a[c] - b[c]).abs()[~both_null]
        assert not diff.isna().any(), f"{c}: null on one side only"
        assert len(diff) == 0 or diff.max() <= tol, f"{c}: max difference {diff.max()}"
