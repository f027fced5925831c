"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["readings", "feed_messages", "sensor_pages", "minute_rollups"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int | None):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return v if digits is None else float(f"{v:.{digits}g}")
    if isinstance(v, Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def _sort(rows: list[tuple]) -> list[tuple]:
    # Sort on values rounded to 6 digits so that sums differing only in their
    # last bits (addition order) land in the same place in both lists.
    return sorted(rows, key=lambda r: _key(_norm(r, 6)))


def spark_rows(df) -> list[tuple]:
    return _sort([tuple(_norm(v, None) for v in r) for r in df.collect()])


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) if c in names else [n.lower() for n in names].index(c.lower()) for c in columns]
    return _sort([tuple(_norm(r[i], None) for i in idx) for r in rel.fetchall()])


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal as multisets, floats compared to a relative 1e-9.

    Rows are first looked for among rows with equal values to 4 significant
    digits, then among rows equal in their non-float columns, so the order of
    near-equal rows and rounding boundaries do not matter.
    """
    if len(a) != len(b):
        return False
    coarse: dict = {}
    loose: dict = {}
    for i, row in enumerate(b):
        coarse.setdefault(_coarse(row), []).append(i)
        loose.setdefault(_exact_part(row), []).append(i)
    used = set()
    for row in a:
        found = None
        for candidates in (coarse.get(_coarse(row), []), loose.get(_exact_part(row), [])):
            for i in candidates:
                if i not in used and _close(row, b[i]):
                    found = i
                    break
            if found is not None:
                break
        if found is None:
            return False
        used.add(found)
    return True


def _exact_part(row):
    return repr(tuple(x for x in row if not isinstance(x, float)))


def _coarse(row):
    return repr(_norm(row, 4))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(_norm(r, 9) for r in a), Counter(_norm(r, 9) for r in b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {sum((ca - cb).values())}: {only_a}\nsql-only {sum((cb - ca).values())}: {only_b}"
