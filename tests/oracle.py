"""Run a stored SQL statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def normalize(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6):
    cols, expected = duckdb_rows(sql, data_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = normalize([tuple(r) for r in df.collect()], digits)
    exp = normalize(expected, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, mismatches[:3]
