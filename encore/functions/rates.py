"""Rates, shares and listening ratios as Spark Column expressions.

Percentages of counts are rounded half away from zero in exact integer
arithmetic, so a rate that lies exactly on a tie (say 0.285 percent) rounds the
same way whatever the floating-point error of the division would be.  The
rounding runs on aggregated values only, so it costs nothing per event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def half_up_ratio(num: Column, den: Column, factor: int = 100, decimals: int = 1) -> Column:
    """Round num * factor / den to `decimals` places, half away from zero.

    `num` and `den` are non-negative integer columns.  The result is a double,
    NULL when `den` is NULL or 0.
    """
    scale = factor * 10**decimals
    n2 = num.cast(_EXACT) * F.lit(2 * scale).cast(_EXACT) + den.cast(_EXACT)
    d2 = den.cast(_EXACT) * F.lit(2).cast(_EXACT)
    units = ((n2 - n2 % d2) / d2).cast("long")
    return F.when(den > 0, units / F.lit(float(10**decimals)))


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double half away from zero (Spark's `round`)."""
    return F.round(value, decimals)


def round_mean(value: Column, decimals: int) -> Column:
    """Round a mean of ratios half away from zero.

    Summing ratios as doubles can leave an exact tie (28.25) a hair below
    itself; the first rounding, far finer than the second, restores it.
    """
    return F.round(F.round(value, 9), decimals)


def in_year(day: str, year: int) -> Column:
    """Whether a date column lies in `year`, as a range that file statistics can prune by."""
    return F.col(day).between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))


def rate_pct(flag: Column | str, decimals: int = 1) -> Column:
    """Aggregate: 100 x true / non-NULL values of a boolean, rounded half up.

    NULL flags leave both numerator and denominator; NULL when no flag is known.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    return half_up_ratio(F.count_if(flag), F.count(flag), 100, decimals)


def unrounded_pct(num: Column, den: Column) -> Column:
    """100 x num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def listen_ratio(listened: Column | str, total: Column | str) -> Column:
    """Share of the track heard, uncapped; NULL when the length is NULL or 0."""
    listened = F.col(listened) if isinstance(listened, str) else listened
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(listened.cast("double"), total.cast("double"))


def completion_ratio(listened: Column | str, total: Column | str) -> Column:
    """Share of the track heard, capped at 1.0.

    A NULL ratio stays NULL; `least` is not used because it would skip the
    NULL and report an unknown track as fully played.
    """
    r = listen_ratio(listened, total)
    return F.when(r > 1.0, F.lit(1.0)).otherwise(r)


def engaged_flag(skipped: Column | str, listened: Column | str, total: Column | str) -> Column:
    """Not skipped and more than half the track heard, in three-valued logic."""
    skipped = F.col(skipped) if isinstance(skipped, str) else skipped
    return (~skipped) & (listen_ratio(listened, total) > 0.5)
