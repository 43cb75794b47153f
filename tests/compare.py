"""Order-insensitive comparison of query results with reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "tolist") and not isinstance(v, (str, int)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in pdf[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v) for v in rec)] += 1
    return out


def _split(row: tuple) -> tuple[tuple, tuple]:
    """Exact part (floats masked) and float part of a normalised row."""
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def assert_same_bag(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    """Equal as bags of rows; floats equal within a relative 1e-9 (sums differ in order)."""
    columns = columns or list(expected.columns)
    assert set(columns) <= set(actual.columns), f"columns differ: {list(actual.columns)} vs {columns}"
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, pdf in enumerate((actual, expected)):
        for row, n in rows_of(pdf, columns).items():
            exact, floats = _split(row)
            groups.setdefault(exact, [[], []])[side].extend([floats] * n)
    bad = []
    for exact, (got, want) in groups.items():
        got, want = sorted(got), sorted(want)
        if len(got) != len(want) or not all(_close(a, b) for a, b in zip(got, want)):
            bad.append((exact, got[:2], want[:2]))
    assert not bad, f"{len(bad)} row groups differ, e.g. {bad[:3]}"


def spark_to_pandas(df) -> pd.DataFrame:
    """Collect a small test result as pandas with Python objects (dates stay dates)."""
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)
