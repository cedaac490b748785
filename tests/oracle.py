"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, bool):
        return ("b", v, v)
    if isinstance(v, (int, float)):
        return ("n", float(v), v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat(), v)
    if isinstance(v, dt.date):
        return ("d", v.isoformat(), v)
    return ("s", v, v)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, "", 0.0, ""))
        else:
            kind, key, _ = _norm(v)
            if kind == "n":
                out.append((0, kind, round(key, 6) if math.isfinite(key) else key, ""))
            else:
                out.append((0, kind, 0.0, str(key)))
    return tuple(out)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    ka, va, _ = _norm(a)
    kb, vb, _ = _norm(b)
    if ka == "n" and kb == "n":
        if isinstance(a, Decimal) and isinstance(b, (Decimal, int)) or \
                isinstance(b, Decimal) and isinstance(a, (Decimal, int)):
            return Decimal(a) == Decimal(b)
        return math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9)
    return va == vb


def compare(df, con, sql, *, ordered=False, rel=1e-9):
    """Assert the DataFrame equals the SQL result as a bag (or a list)."""
    got = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want = [tuple(r) for r in res.fetchall()]
    cols = [d[0] for d in res.description]
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w)
        for c, a, b in zip(cols, g, w):
            assert _same(a, b, rel), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"
