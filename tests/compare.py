"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd


def _norm_value(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (pd.Timestamp,)):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x, digits) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), digits)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def normalized_rows(df: pd.DataFrame, columns, digits: int = 9):
    rows = []
    for rec in df[list(columns)].itertuples(index=False):
        rows.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, (int, float)) or isinstance(y, float) and isinstance(x, (int, float)):
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-300)
    if isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y):
        return all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns=None, digits: int = 9):
    """Rows are matched after sorting by their exact (non-float) values, then
    floats are compared with a relative tolerance of 10^-(digits-1)."""
    columns = list(columns or expected.columns)
    assert list(got.columns) == columns or set(columns) <= set(got.columns), (got.columns, columns)
    a = normalized_rows(got, columns, 15)
    b = normalized_rows(expected, columns, 15)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"

    def exact_part(row):
        return tuple((x is None, str(x)) for x in row if not isinstance(x, float))
    a.sort(key=exact_part)
    b.sort(key=exact_part)
    rel = 10.0 ** -(digits - 1)
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"


def with_parsed_json(df: pd.DataFrame, column: str = "value_json") -> pd.DataFrame:
    """Replace JSON text by its parsed value, so numbers compare with tolerance."""
    out = df.copy()
    out[column] = out[column].map(lambda v: None if v is None else json.loads(v))
    return out
