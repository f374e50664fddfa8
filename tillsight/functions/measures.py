"""Exact rounding rules for the reported figures.

Means and percentages are computed from integer sums and counts with exact
integer arithmetic, so a figure never depends on how rows were partitioned and
never suffers a double rounding. Ratings are summed at micro precision (their
values carry at most six decimals), which keeps their means exact as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"
MICRO = 1_000_000


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ratio_round(num: Column, den: Column, places: int, mode: str = "half_up") -> Column:
    """``num / den`` rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` must hold integers. ``half_up`` rounds halves away from
    zero (the SQL ``ROUND`` of an exact decimal); ``half_even`` sends halves to
    the even neighbour. Null when ``den`` is null or not positive.
    """
    scale = 10 ** places
    n = num.cast(_INT)
    d = den.cast(_INT)
    scaled = F.abs(n) * F.lit(scale).cast(_INT)
    if mode == "half_up":
        q = _div(scaled * 2 + d, d * 2)
    elif mode == "half_even":
        q0 = _div(scaled, d)
        twice_rest = (scaled - q0 * d) * 2
        up = (twice_rest > d) | ((twice_rest == d) & (q0 % 2 == 1))
        q = q0 + F.when(up, 1).otherwise(0)
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    value = F.signum(n) * q.cast("double") / F.lit(float(scale))
    return F.when(d > 0, value + F.lit(0.0))


def pct(part: Column, whole: Column, places: int) -> Column:
    """100 × part / whole as an exact decimal rounded half-up."""
    return ratio_round(part.cast(_INT) * 100, whole, places)


def micro_units(x: Column) -> Column:
    """A decimal value as an exact integer count of millionths."""
    return (x.cast("decimal(24,6)") * MICRO).cast(_INT)


def sum_micro(x: Column) -> Column:
    """Aggregate: exact sum of ``x`` in millionths."""
    return F.sum(micro_units(x))


def mean_int(x: Column, places: int, mode: str = "half_up") -> Column:
    """Aggregate: exact mean of an integer column, rounded."""
    return ratio_round(F.sum(x), F.count(x), places, mode)


def mean_decimal(x: Column, places: int, mode: str = "half_up") -> Column:
    """Aggregate: exact mean of a decimal-valued double column (such as a rating), rounded."""
    return ratio_round(sum_micro(x), F.count(x) * MICRO, places, mode)


def mean_raw(x: Column) -> Column:
    """Aggregate: the unrounded mean from an exact sum, for ranking and comparison."""
    return F.try_divide(sum_micro(x).cast("double"), F.count(x) * float(MICRO))


def clean_double(x: Column) -> Column:
    """NaN becomes null, so that it counts as missing everywhere."""
    return F.nanvl(x, F.lit(None).cast("double"))
