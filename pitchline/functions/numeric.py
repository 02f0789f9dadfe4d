"""Exact rounding of integer ratios and integer parsing.

Ratios of two integers are rounded half away from zero with integer arithmetic, so the
result never depends on binary floating point or on intermediate decimal scales:
``round(n / d, 2) = sign(n·d) · ((200·|n| + |d|) div (2·|d|)) / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative bigints (the dividend is made a multiple first)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def _scaled_ratio(num: Column, den: Column, scale: int) -> Column:
    n = num.cast("bigint")
    d = den.cast("bigint")
    q = _int_div(F.lit(2 * scale) * F.abs(n) + F.abs(d), F.lit(2) * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed / F.lit(float(scale)))


def ratio_2dp(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to 2 decimals; NULL when den is 0 or NULL."""
    return _scaled_ratio(num, den, 100)


def percent(num: Column, den: Column) -> Column:
    """``100 · num / den`` rounded half away from zero to 2 decimals; NULL when den is 0/NULL."""
    return _scaled_ratio(num.cast("bigint") * F.lit(100), den, 100)


def positive_rate(num: Column, den: Column) -> Column:
    """``num / den`` to 2 decimals when num > 0, otherwise 0.0 (NULL num included)."""
    return F.when(num > 0, ratio_2dp(num, den)).otherwise(F.lit(0.0))


def whole_number(c: Column) -> Column:
    """Integer value of trimmed text, NULL unless it is a whole number that fits an int."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
