"""Exact money arithmetic on decimal columns.

Money never passes through floating point.  Stakes and balances are ``decimal(18,2)``,
payouts ``decimal(18,4)``; reports round each payout to cents (half up) before summing
unless a report asks for the exact four-place total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_analytics.schemas import MONEY, PAYOUT

WIDE = T.DecimalType(38, 2)
WIDE4 = T.DecimalType(38, 4)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Cast to ``decimal(18,2)``."""
    return col_(c).cast(MONEY)


def cents(c: Column | str) -> Column:
    """Round a money value half up to cents, keeping the decimal type."""
    return F.round(col_(c), 2).cast(MONEY)


def exact4(c: Column | str) -> Column:
    return col_(c).cast(PAYOUT)


def sum_money(c: Column | str) -> Column:
    """Exact decimal sum reported at two places."""
    return F.sum(col_(c)).cast(MONEY)


def sum_cents(c: Column | str) -> Column:
    """Sum of values each rounded half up to cents first (nulls skipped)."""
    return F.sum(cents(c)).cast(MONEY)


def sum_cents_or_zero(c: Column | str) -> Column:
    """As ``sum_cents`` but treating a null value as zero."""
    return F.sum(F.coalesce(cents(c), F.lit(0).cast(MONEY))).cast(MONEY)


def mean_of(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """``total / count`` rounded half up to six places, then to ``places``.

    This is how an SQL ``avg`` over a two-place decimal behaves (its result carries six
    places), so a mean rebuilt from partial sums and counts matches ``round(avg(x), 2)``.
    Null when ``count`` is zero or null.
    """
    quotient = F.try_divide(col_(total).cast(WIDE), col_(count).cast(T.DecimalType(20, 0)))
    six = F.round(quotient, 6)
    return F.round(six, places).cast(MONEY)


def mean_money(c: Column | str) -> Column:
    """``avg`` of a two-place decimal rounded half up to six places, then to two."""
    return F.round(F.avg(col_(c)), 2).cast(MONEY)


def exact_round_ratio(num: Column | str, den: Column | str, places: int, num_scale: int = 0, den_scale: int = 0) -> Column:
    """``num / den`` rounded half up (away from zero) to ``places`` decimals, exactly.

    ``num`` and ``den`` are decimals or integers with at most ``num_scale`` and
    ``den_scale`` fractional digits.  Both are turned into whole numbers of their
    smallest unit; with ``a = |N| x 10^k x 2 + |D|`` and ``b = 2|D|`` the rounded
    result in units of ``10^-places`` is ``floor(a / b) = (a - a mod b) / b``, an exact
    quotient, so no intermediate rounding can tip a half.  Null when ``den`` is 0.
    """
    whole = T.DecimalType(38, 0)
    n = (col_(num) * F.lit(10**num_scale)).cast(whole)
    d = (col_(den) * F.lit(10**den_scale)).cast(whole)
    k = den_scale - num_scale + places
    if k < 0:
        raise ValueError("places too small for the operands' scales")
    a = F.abs(n) * F.lit(10**k * 2).cast(whole) + F.abs(d)
    b = F.abs(d) * F.lit(2).cast(whole)
    units = ((a - F.pmod(a, b)) / b).cast(whole)
    sign = F.signum(n) * F.signum(d)
    value = (units * sign.cast(whole)).cast(T.DecimalType(38, 0)) / F.lit(10**places).cast(whole)
    return F.when(d != 0, value.cast(T.DecimalType(38, places)))


def percent(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """``part x 100 / whole`` for counts, rounded half up exactly; null when ``whole`` is 0."""
    return exact_round_ratio(col_(part) * F.lit(100), whole, places)


def ratio(part: Column | str, whole: Column | str, places: int = 4) -> Column:
    """``part / whole`` for counts, rounded half up exactly; null when ``whole`` is 0."""
    return exact_round_ratio(part, whole, places)


def with_money_types(df: DataFrame, columns: dict[str, T.DataType]) -> DataFrame:
    """Cast listed columns to their declared types, leaving the rest untouched."""
    return df.select(
        *[F.col(c).cast(columns[c]).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
