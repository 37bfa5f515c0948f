"""Helpers for comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import json
import math

import duckdb
import pandas as pd


def duck_frame(sql: str, root: str, tables: tuple[str, ...]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def _norm(v):
    """A hashable, order-stable form; floats are kept for tolerant comparison."""
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", round(v, 6))
        if isinstance(v, tuple):
            return ("t", tuple(k(x) for x in v))
        return ("v", str(v))
    return tuple(k(v) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, *, rel: float = 1e-9,
                     abs_: float = 1e-9, columns: list[str] | None = None) -> None:
    cols = columns or list(expected.columns)
    assert list(actual.columns)[: len(cols)] == cols or set(cols) <= set(actual.columns), (actual.columns, cols)
    a = sorted((tuple(_norm(v) for v in row) for row in actual[cols].itertuples(index=False)), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False)), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, rel, abs_), f"row {i}: {x} != {y}"


def parsed(text: str):
    return json.loads(text)
