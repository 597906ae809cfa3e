"""Exact integer rounding, so results do not drift with floating point.

SQL's ``ROUND`` on exact numerics rounds half away from zero.  Spark's ``avg``
on decimals rounds twice and ``/`` is fractional, so means and percentages are
computed from integer sums and counts with a single rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half away from zero to a whole number (long).

    Both arguments are integral and ``den`` is positive; NULL when ``den`` is 0.
    Uses ``(2|n| + d) div 2d`` so no fractional value is ever formed.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    q = F.call_function("div", F.lit(2) * F.abs(n) + d, F.lit(2) * d)
    return F.when(d == 0, F.lit(None).cast("long")).when(n >= 0, q).otherwise(-q)


def mean_rounded(total: Column | str, count: Column | str) -> Column:
    """Exact mean ``total / count`` rounded half away from zero (long)."""
    return rounded_div(total, count)


def percentage(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half away from zero to two places (double).

    Computed as an integer number of hundredths, then divided once, so the
    same count pair always gives the same double.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    hundredths = F.call_function("div", F.lit(20000) * p + w, F.lit(2) * w)
    return F.when(w == 0, F.lit(None).cast("double")).otherwise(hundredths.cast("double") / F.lit(100.0))


def round_half_away(total: Column | str, count: Column | str, places: int) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals (double)."""
    scale = 10**places
    n = _col(total).cast("long")
    d = _col(count).cast("long")
    q = F.call_function("div", F.lit(2 * scale) * F.abs(n) + d, F.lit(2) * d)
    signed = F.when(n >= 0, q).otherwise(-q)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(signed.cast("double") / F.lit(float(scale)))


def midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Integer midpoint ``(lo + hi) / 2`` with the fraction truncated toward zero."""
    return F.call_function("div", _col(lo).cast("long") + _col(hi).cast("long"), F.lit(2))
