"""Order-insensitive comparison of result tables (bags of rows)."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        v = decimal.Decimal(repr(round(v, 6)))
    if isinstance(v, (decimal.Decimal, int)):
        return decimal.Decimal(v).normalize()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def as_bag(rows, columns) -> Counter:
    return Counter(tuple(_cell(r[c]) for c in columns) for r in rows)


def spark_bag(df, columns=None):
    columns = columns or df.columns
    return as_bag([r.asDict() for r in df.collect()], columns), list(columns)


def duck_bag(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [dict(zip(names, r)) for r in cur.fetchall()]
    return as_bag(rows, columns)


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in first: {only_a}\nonly in second: {only_b}"
