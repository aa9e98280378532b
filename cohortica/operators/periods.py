"""Tagging rows with the campaign period they fall in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortica.config import Window
from cohortica.functions.dates import day_in_window, ts_in_window


def period_predicate(col: str, windows: list[tuple[str, Window]], kind: str = "ts") -> Column:
    """OR of literal window predicates, so the day filter reaches the scan."""
    test = ts_in_window if kind == "ts" else day_in_window
    pred = None
    for _, w in windows:
        p = test(col, w)
        pred = p if pred is None else (pred | p)
    return pred


def period_label(col: str, windows: list[tuple[str, Window]], kind: str = "ts") -> Column:
    test = ts_in_window if kind == "ts" else day_in_window
    expr = None
    for label, w in windows:
        expr = F.when(test(col, w), label) if expr is None else expr.when(test(col, w), label)
    return expr


def tag_periods(df: DataFrame, col: str, windows: list[tuple[str, Window]], kind: str = "ts") -> DataFrame:
    """Keep rows inside any window and label each with its period.

    Windows of one request never overlap (the request checks it), so a row has
    at most one period and no explode is needed.
    """
    return df.where(period_predicate(col, windows, kind)).withColumn("period", period_label(col, windows, kind))
