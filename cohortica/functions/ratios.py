"""Ratios, money sums and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def div_or_null(num, den) -> Column:
    """num / den as a double; null when den is 0 or null."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n / d)


def div_or_zero(num, den) -> Column:
    """num / den as a double; 0 when den is 0 or null (dashboard convention)."""
    return F.coalesce(div_or_null(num, den), F.lit(0.0))


def finite_or_null(col) -> Column:
    """NaN and infinities become null."""
    c = _c(col).cast("double")
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def money_sum(col) -> Column:
    """Exact sum of two-decimal amounts, returned as a double.

    Summing as decimal makes the result independent of row order and
    partitioning, which a double sum is not.
    """
    return F.sum(_c(col).cast("decimal(18,2)")).cast("double")
