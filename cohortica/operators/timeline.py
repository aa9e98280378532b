"""Joins in time: the first event after a moment, and the intervals that hold a moment.

Both deal rows out by key and calendar bin instead of by key alone, so a user with a large part of all events is
worked on by many tasks. No event is paired with all others of its user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from cohortica.operators.joins import attach_one_row


def _day(time: str) -> Column:
    return F.unix_date(F.to_date(time))


def _bin(key: str, time: str, days: int) -> Column:
    """The bin of a moment. Rows without key or time match nothing and are spread over bins by their content."""
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    return F.when(known, F.floor(_day(time) / days)).otherwise(F.pmod(F.xxhash64("*"), F.lit(10_000))).cast("long")


def first_after(rows: DataFrame, events: DataFrame, key: str, after: str, at: str, tie: str, name: str,
                days: int = 1) -> DataFrame:
    """``rows`` with the struct ``name``: the first of ``events`` of the same ``key`` strictly later than ``after``.

    The struct holds the event's columns other than ``key``. Of events at the same time (column ``at``) that with the
    smallest ``tie`` counts. Every row stays; the struct is null if no event follows, or if key or time is null.

    Rows and events of a key are merged in time order within bins of ``days`` days. Where a bin has no later event,
    the first one of the next bin that has any is carried back; that takes one small row per key and bin.
    """
    event = F.struct(*[c for c in events.columns if c != key])
    events = events.where(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), _bin(key, at, days).alias("_bin"),
        F.struct(F.col(at).alias("time"), F.col(tie).alias("tie"), event.alias("event")).alias("_event"))
    rows = rows.select(F.col(key).alias("_key"), _bin(key, after, days).alias("_bin"), F.col(after).alias("_after"),
                       F.struct("*").alias("_row"))

    known = rows.where(F.col("_key").isNotNull() & F.col("_after").isNotNull()).select("_key", "_bin")
    firsts = events.unionByName(known, allowMissingColumns=True).groupBy("_key", "_bin").agg(
        F.min("_event").alias("_first"))
    later_bins = W.partitionBy("_key").orderBy(F.desc("_bin")).rowsBetween(W.unboundedPreceding, -1)
    carried = firsts.select("_key", "_bin", F.last("_first", ignorenulls=True).over(later_bins).alias("_event"))

    merged = events.union(carried.where("_event IS NOT NULL")).unionByName(rows, allowMissingColumns=True)
    # From late to early; at equal times rows come before events, which therefore aren't later than they are.
    order = [F.desc(F.coalesce("_after", "_event.time")), F.desc(F.col("_row").isNotNull()), F.desc("_event.tie")]
    so_far = W.partitionBy("_key", "_bin").orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    found = merged.withColumn("_found", F.last("_event.event", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    matched = F.when(F.col("_key").isNotNull() & F.col("_after").isNotNull(), F.col("_found"))
    return found.select("_row.*", matched.alias(name))


def within_intervals(rows: DataFrame, intervals: DataFrame, key: str, at: str, start: str, end: str, name: str,
                     days: int = 30) -> DataFrame:
    """``rows`` with the struct ``name``: each of ``intervals`` of the same ``key`` that holds the moment ``at``.

    Intervals run from ``start`` up to, not including, ``end``; a null end is open. A row within several intervals is
    returned once for each, and a row within none once, with a null struct.

    An interval stands in each bin of ``days`` days that it touches between the first and the last row, and a row in
    one, so they meet once. Choose ``days`` near the usual length of an interval.
    """
    held = F.struct(*[c for c in intervals.columns if c != key])
    span = rows.agg(F.min(_day(at)).alias("_first"), F.max(_day(at)).alias("_last"))
    intervals = attach_one_row(
        intervals.where(F.col(key).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))), span)
    first = F.greatest(_day(start), "_first")
    last = F.least(F.coalesce(_day(end), "_last"), "_last")
    placed = intervals.where(first <= last).select(
        F.col(key).alias("_key"), F.col(start).alias("_start"), F.col(end).alias("_end"), held.alias(name),
        F.explode(F.sequence(F.floor(first / days), F.floor(last / days))).alias("_bin"))
    rows = rows.select("*", _bin(key, at, days).alias("_at_bin"))
    holds = ((F.col(key) == F.col("_key")) & (F.col("_at_bin") == F.col("_bin")) & (F.col("_start") <= F.col(at))
             & (F.col("_end").isNull() | (F.col("_end") > F.col(at))))
    return rows.join(placed, holds, "left").drop("_key", "_start", "_end", "_bin", "_at_bin")
