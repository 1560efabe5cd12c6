"""Compare a Spark result with rows from DuckDB, ignoring row order unless asked."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from bazaarlens.sources.schemas import ALL_TABLE_NAMES


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ALL_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return ("s", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        return math.isclose(na[1], nb[1], rel_tol=1e-12, abs_tol=1e-12)
    return na == nb


def assert_same_rows(df, expected_cols, expected_rows, ordered: bool = False):
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(expected_cols), (df.columns, expected_cols)
    assert len(got) == len(expected_rows), (len(got), len(expected_rows))
    if not ordered:
        got = sorted(got, key=_key)
        expected_rows = sorted(expected_rows, key=_key)
    for g, e in zip(got, expected_rows):
        assert all(_same(a, b) for a, b in zip(g, e)), (g, e)
