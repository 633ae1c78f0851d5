"""Compare a Spark result with the same statement run in DuckDB over the same files."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, sql: str, folder: str, key: list[str] | None = None, rel: float = 1e-9) -> int:
    """Same columns, same number of rows, and equal values matched on ``key``.

    Without a key, rows are matched on every column that is neither float nor decimal.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(sql, folder)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    if key is None:
        types = dict(spark_df.dtypes)
        key = [c for c in cols if not (types[c] in ("double", "float") or types[c].startswith("decimal"))]

    def keyed(pdf):
        out = {}
        for row in rows_of(pdf, cols):
            k = tuple(row[cols.index(c)] for c in key)
            out.setdefault(k, []).append(row)
        return out

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w), sorted(set(g) ^ set(w), key=str)[:10]
    for k in g:
        assert len(g[k]) == len(w[k]), k
        for ra, rb in zip(sorted(g[k], key=str), sorted(w[k], key=str)):
            for c, a, b in zip(cols, ra, rb):
                assert _same(a, b, rel), (k, c, a, b)
    return len(got)
