"""Calendar helpers on wall-clock timestamps and ``yyyyMMdd`` day keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortica.config import Window


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of(ts) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(_c(ts))


def day_int_to_date(day) -> Column:
    """A ``yyyyMMdd`` integer key as a date."""
    return F.to_date(F.lpad(_c(day).cast("string"), 8, "0"), "yyyyMMdd")


def month_of(date_col) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_c(date_col)), "month")


def ts_in_window(ts, window: Window) -> Column:
    """Half-open timestamp predicate for an inclusive day window; pushes down to the scan."""
    c = _c(ts)
    return (c >= F.lit(window.start_ts)) & (c < F.lit(window.end_exclusive))


def day_in_window(day, window: Window) -> Column:
    """Predicate on a ``yyyyMMdd`` integer day key."""
    return _c(day).between(window.start_int, window.end_int)
