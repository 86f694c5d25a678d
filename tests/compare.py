"""Row comparison between Spark results and DuckDB results of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm_value(v, float_digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{float_digits}g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, float_digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def norm_rows(rows, float_digits: int = 9):
    return [tuple(norm_value(v, float_digits) for v in r) for r in rows]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql: str, ordered: bool = False, float_digits: int = 9):
    got = norm_rows(spark_rows(spark_df), float_digits)
    want = norm_rows(duck_rows(con, sql), float_digits)
    if ordered:
        assert got == want, _diff(got, want)
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want, limit: int = 8):
    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"rows got={len(got)} want={len(want)}\nextra={extra}\nmissing={missing}"
