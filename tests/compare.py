"""Comparing a Spark result with an independent DuckDB result, value by value."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

REL = 1e-9
ABS = 1e-12


def _plain(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or (isinstance(v, (pd.Timestamp, np.datetime64)) and pd.isna(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NA:
        return None
    return v


def _rows(df: pd.DataFrame, date_columns: set[str]) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        row = []
        for name, v in zip(df.columns, rec):
            p = _plain(v)
            if name in date_columns and isinstance(p, str):
                p = p[:10]
            row.append(p)
        out.append(tuple(row))
    return out


def _sort_key(row: tuple, float_idx: set[int]):
    return tuple(
        (0, "") if v is None else (1, str(v)) for i, v in enumerate(row) if i not in float_idx
    )


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=REL, abs_tol=ABS)
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, ordered: bool = False, date_columns=("day", "month")) -> None:
    """Same columns in the same order, same rows (as a multiset, or in order), floats to 1e-9 relative."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    dates = set(date_columns)
    a, b = _rows(spark_pdf, dates), _rows(duck_pdf, dates)
    float_idx = {
        i for i, c in enumerate(spark_pdf.columns) if pd.api.types.is_float_dtype(spark_pdf[c]) and c not in dates
    } | {i for i, c in enumerate(duck_pdf.columns) if pd.api.types.is_float_dtype(duck_pdf[c]) and c not in dates}
    if not ordered:
        a.sort(key=lambda r: _sort_key(r, float_idx))
        b.sort(key=lambda r: _sort_key(r, float_idx))
    bad = []
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if not _same(x, y):
                bad.append((spark_pdf.columns[i], ra, rb))
                break
        if len(bad) >= 3:
            break
    assert not bad, bad
