"""Order-insensitive comparison of result rows from Spark, DuckDB or plain Python."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def canonical(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return None
        if isinstance(v, int):
            return v
        return int(f) if f.is_integer() and abs(f) < 2**53 else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canonical(x) for x in v)
    return v


def canonical_rows(rows) -> list[tuple]:
    out = [tuple(canonical(x) for x in r) for r in rows]
    return sorted(out, key=repr)


def assert_same_rows(actual, expected, label: str = ""):
    a, e = canonical_rows(actual), canonical_rows(expected)
    if a == e:
        return
    sa, se = set(a), set(e)
    only_a = sorted(sa - se, key=repr)[:5]
    only_e = sorted(se - sa, key=repr)[:5]
    raise AssertionError(
        f"{label}: {len(a)} rows vs {len(e)} expected; "
        f"only in actual {only_a}; only in expected {only_e}")
