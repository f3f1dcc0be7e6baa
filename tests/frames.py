"""Comparison of query results as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["transfers", "flights", "weather", "player_stat_lines", "gamelog_lines"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if v == 0 or abs(v) < 1e6 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    a, b = multiset(spark_rows, digits), multiset(duck_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"rows differ: {sum(a.values())} vs {sum(b.values())}; spark only {only_a}; sql only {only_b}")
