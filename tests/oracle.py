"""Run reference SQL in DuckDB and compare a Spark result with it."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ("dim_sector", "dim_stock", "fact_prices", "raw_bars", "feed_rows", "universe",
          "company_names")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "date") and not isinstance(v, str) and hasattr(v, "hour"):
        return v.date()
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None,
                rel: float = 1e-9, loose: dict | None = None, max_loose: int = 3):
    """Assert two results hold the same rows.

    Rows are matched on `keys` (all columns when None).  Floats agree within
    `rel` (relative, with an absolute floor).  Columns in `loose` may differ by
    up to the given absolute amount on at most `max_loose` rows (values that
    sit on a rounding boundary).
    """
    loose = loose or {}
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows, e_rows = rows(actual, cols), rows(expected, cols)
    if keys:
        idx = [cols.index(k) for k in keys]
        a_map = {tuple(r[i] for i in idx): r for r in a_rows}
        e_map = {tuple(r[i] for i in idx): r for r in e_rows}
        assert len(a_map) == len(a_rows), "duplicate keys in actual"
        assert set(a_map) == set(e_map), sorted(set(a_map) ^ set(e_map), key=str)[:5]
        pairs = [(a_map[k], e_map[k]) for k in e_map]
    else:
        pairs = list(zip(sorted(a_rows, key=_key), sorted(e_rows, key=_key)))
    loose_hits = {c: 0 for c in loose}
    for a, e in pairs:
        for c, x, y in zip(cols, a, e):
            if x is None or y is None:
                assert x is None and y is None, (c, a, e)
                continue
            if isinstance(x, float) or isinstance(y, float):
                tol = max(rel * max(abs(x), abs(y)), 1e-12)
                if abs(x - y) <= tol:
                    continue
                if c in loose and abs(x - y) <= loose[c]:
                    loose_hits[c] += 1
                    continue
                raise AssertionError((c, a, e))
            assert x == y, (c, a, e)
    for c, n in loose_hits.items():
        assert n <= max_loose, (c, n)
