"""Exact rounding helpers against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal as D

from hypothesis import given, settings
from hypothesis import strategies as st

from wager_analytics.functions.money import exact_round_ratio


def _want(n: D, d: D, places: int):
    if d == 0:
        return None
    return (n / d).quantize(D(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_half_cases(spark):
    rows = [(D("1.00"), D("8.00")), (D("-1.00"), D("8.00")), (D("2.00"), D("3.00")), (D("0.00"), D("5.00")), (D("5.00"), D("0.00")), (D("12345678.91"), D("2000000.02"))]
    df = spark.createDataFrame(rows, "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(exact_round_ratio("n", "d", 2, 2, 2)).collect()]
    assert got == [D("0.13"), D("-0.13"), D("0.67"), D("0.00"), None, D("6.17")]


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-10**12, 10**12), st.integers(-10**9, 10**9)),
        min_size=1,
        max_size=30,
    ),
    st.integers(0, 4),
)
def test_matches_decimal_quantize(spark, pairs, places):
    # Made-up counts, including exact halves, zero denominators and signs.
    rows = [(n, d) for n, d in pairs] + [(n * 2 + 1, 2 * 10**places) for n, _ in pairs[:3]]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(exact_round_ratio("n", "d", places)).collect()]
    want = [_want(D(n), D(d), places) for n, d in rows]
    assert got == want
