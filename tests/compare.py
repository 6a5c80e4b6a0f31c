"""Comparing a DataFrame with the rows of a DuckDB statement, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from carelog.sources.tables import TABLES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table under ``root``, in UTC."""
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{table_path(root, name)}')")
    return con


def norm(v):
    """A comparable spelling of one value: numbers as floats, instants in UTC, NaN as NULL."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return f
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def _split(row):
    key, nums = [], []
    for x in row:
        (nums if isinstance(x, float) else key).append(x)
        if isinstance(x, float):
            key.append("#")
    return tuple(map(str, key)), tuple(nums)


def _close(a: tuple, b: tuple, rel: float, abs_: float) -> bool:
    return all(math.isclose(x, y, rel_tol=rel, abs_tol=abs_) for x, y in zip(a, b))


def same_rows(got: list, expected: list, rel: float = 1e-9, abs_: float = 1e-6):
    """Multiset comparison: rows match when their other values are equal and their floats are
    close. Returns the unmatched rows of each side."""
    groups: dict = {}
    for r in expected:
        k, f = _split(r)
        groups.setdefault(k, []).append((f, r))
    extra = []
    for r in got:
        k, f = _split(r)
        cands = groups.get(k, [])
        for i, (g, _) in enumerate(cands):
            if _close(f, g, rel, abs_):
                cands.pop(i)
                break
        else:
            extra.append(r)
    missing = [r for c in groups.values() for _, r in c]
    return missing, extra


def diff(df, con: duckdb.DuckDBPyConnection, sql: str, show: int = 5) -> list[str]:
    """Differences between ``df`` and the statement's rows; empty when they agree."""
    problems = []
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(norm(x) for x in r) for r in res.fetchall()]
    if [c.lower() for c in df.columns] != [n.lower() for n in names]:
        problems.append(f"columns differ: {df.columns} vs {names}")
        return problems
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    missing, extra = same_rows(got, expected)
    if missing or extra:
        problems.append(f"rows: {len(got)} vs expected {len(expected)}; "
                        f"{len(missing)} missing, {len(extra)} unexpected")
        for r in missing[:show]:
            problems.append(f"  missing    {r}")
        for r in extra[:show]:
            problems.append(f"  unexpected {r}")
    return problems
