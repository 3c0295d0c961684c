"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pandas as pd

TABLES = ["trades", "quotes", "bars_1m", "quote_bars_1m", "feed_envelopes", "bus_messages",
          "archive_files", "archive_checksums", "history_pages", "markers", "instruments"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _missing(v) -> bool:
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return False
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _same(a, b, tol: float) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)) or hasattr(a, "tolist"):
        return [int(x) if hasattr(x, "item") else x for x in list(a)] == \
            [int(x) if hasattr(x, "item") else x for x in list(b)]
    if isinstance(a, str) and isinstance(b, str) and a[:1] == "{" and b[:1] == "{":
        # JSON text: the same object, whatever the key order or number spelling.
        try:
            return json.loads(a) == json.loads(b)
        except ValueError:
            return a == b
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_matches_sql(df, root: str, sql: str, key: list[str] | None = None,
                       tol: float = 1e-8) -> int:
    """Assert a Spark DataFrame equals the rows of ``sql`` (same columns, any order)."""
    got = _normalise(df.toPandas())
    want = _normalise(duck(root).execute(sql).df())
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    cols = key or list(got.columns)
    got = got.sort_values(cols, kind="mergesort", na_position="first").reset_index(drop=True)
    want = want.sort_values(cols, kind="mergesort", na_position="first").reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(got[c].tolist(), want[c].tolist())):
            a = None if a is pd.NaT else a
            b = None if b is pd.NaT else b
            if not _same(a, b, tol):
                bad.append((c, i, a, b))
                break
    assert not bad, f"mismatches (column, row, spark, sql): {bad[:10]}"
    return len(got)
