"""Row comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("member_profiles", "meal_entries", "upload_lines", "customer", "events")


def duck(folder: str, sql: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        try:
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        except duckdb.Error:
            pass
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def duck_frames(frames: dict, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, type(v).__name__ if v is not None else "", v if v is not None else 0)
                 if not isinstance(v, (dt.date, dt.datetime, tuple)) else (v is None, "x", str(v))
                 for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def assert_same_rows(spark_df, sql_or_result, folder: str | None = None, exclude=("week_processed",),
                     rel: float = 0.0, columns: list[str] | None = None):
    """The Spark rows equal the reference rows as a multiset (columns by name)."""
    if isinstance(sql_or_result, str):
        names, ref = duck(folder, sql_or_result)
    else:
        names, ref = sql_or_result
    cols = columns or [c for c in spark_df.columns if c not in exclude]
    missing = [c for c in cols if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in ref]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        ok = all(_close(a, b, rel) for a, b in zip(g, w))
        assert ok, f"row differs:\n spark {g}\n   ref {w}"
