"""Comparison helpers for job results and their equivalent SQL."""

import datetime
import decimal
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def assert_same(got, expected):
    g, e = rows_of(got), rows_of(expected)
    if g != e:
        sg, se = set(g), set(e)
        raise AssertionError(f"{len(g)} vs {len(e)} rows; only job: {list(sg - se)[:3]}; "
                             f"only SQL: {list(se - sg)[:3]}")
