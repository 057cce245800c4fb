"""Numeric helpers with the null and NaN rules of the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_nan_null(c, value: float) -> Column:
    """Replace null and NaN by ``value`` (what ``DataFrame.na.fill`` does)."""
    c = _col(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(value)).otherwise(c)


def cap_at(value, limit) -> Column:
    """``limit`` when ``value > limit``, else ``value``; null stays null.

    Spark orders NaN above every number, so a NaN value is capped.
    """
    value, limit = _col(value), _col(limit)
    return F.when(value > limit, limit).otherwise(value)


def finite(c) -> Column:
    """Whether a double is a number, so neither null nor NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def safe_ratio(num, den) -> Column:
    """``num / den``, null when ``den`` is null or zero."""
    return F.try_divide(_col(num), _col(den))


def paired_order(first: Column, second: Column) -> Column:
    """One number that sorts two ``long`` columns by ``first``, then ``second``.

    A maximum over it is a hash aggregation with map-side combining, where a
    maximum over a struct sorts and a ranking window holds a whole key in one
    task.  A null ``second`` comes before all others; ``first`` has at most
    18 digits.
    """
    low = F.coalesce(second, F.lit(-(1 << 63))).cast("decimal(20,0)")
    return first.cast("decimal(18,0)") * F.lit(str(1 << 64)).cast("decimal(20,0)") + low
