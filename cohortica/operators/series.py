"""Daily and monthly series: calendars, running totals, carry-forward and first-event curves.

Series are built from aggregates whose size is bounded by the number of days
in a window, so ordering them in one window partition is cheap at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortica.config import Window as DayWindow


def calendar(spark: SparkSession, window: DayWindow, col: str = "day") -> DataFrame:
    """One row per day of an inclusive window (the window is checked to be in order)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(window.start), F.lit(window.end), F.expr("INTERVAL 1 DAY"))).alias(col)
    )


def month_calendar(spark: SparkSession, first: dt.date, last: dt.date, col: str = "month") -> DataFrame:
    """First days of every month from ``first`` to ``last`` inclusive."""
    if last < first:
        raise ValueError("reversed month range")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first.replace(day=1)), F.lit(last.replace(day=1)), F.expr("INTERVAL 1 MONTH")))
        .alias(col)
    )


def densify(cal: DataFrame, facts: DataFrame, keys: list[str], zero_cols: list[str]) -> DataFrame:
    """Left-join facts to a calendar; missing counts and amounts become 0."""
    out = cal.join(facts, keys, "left")
    return out.fillna(0, subset=zero_cols)


def running(col: str, order: str, partition: list[str] | None = None) -> Column:
    """Running sum from the first row through the current one."""
    w = Window.partitionBy(*(partition or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(col).over(w)


def carry_forward(df: DataFrame, cols: list[str], order: str, partition: list[str] | None = None,
                  zero_is_missing: bool = True) -> DataFrame:
    """Replace a missing level (null, and 0 when ``zero_is_missing``) with the last present one; 0 before any."""
    w = Window.partitionBy(*(partition or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for c in cols:
        v = F.nullif(F.col(c), F.lit(0)) if zero_is_missing else F.col(c)
        df = df.withColumn(c, F.coalesce(F.last(v, ignorenulls=True).over(w), F.lit(0)).cast(df.schema[c].dataType))
    return df


def across_months(df: DataFrame, cols: list[str], day: str) -> DataFrame:
    """Turn running totals that restart every month into totals since the first row.

    To each day of a dense daily series the last total of every earlier month is added.
    """
    earlier = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    ended = {c: F.sum(F.when(F.col(day) == F.last_day(day), F.col(c))).over(earlier) for c in cols}
    return df.withColumns({c: F.col(c) + F.coalesce(total, F.lit(0)) for c, total in ended.items()})


def running_with_resets(df: DataFrame, value: str, supplied: str, order: str, out: str,
                        partition: list[str] | None = None) -> DataFrame:
    """Running sum of ``value`` that restarts from ``supplied`` wherever a non-zero cumulative is given.

    On a row with a non-zero ``supplied`` the result is that number; on other
    rows it is the last supplied number plus the values since then (or the
    plain running sum before any). Each reset opens a segment, and the sum runs
    within the segment, so the windows stay ordered by ``order`` only.
    """
    part = partition or []
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    given = F.col(supplied).isNotNull() & (F.col(supplied) != 0)
    df = df.withColumn("_seg", F.sum(F.when(given, 1).otherwise(0)).over(w))
    seg = Window.partitionBy(*part, "_seg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    base = F.first(F.when(given, F.col(supplied)), ignorenulls=True).over(seg)
    since = F.sum(F.when(given, F.lit(0)).otherwise(F.col(value))).over(seg)
    return df.withColumn(out, F.coalesce(base, F.lit(0)) + since).drop("_seg")
