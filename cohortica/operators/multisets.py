"""Comparing tables as multisets: which rows one has more often than the other, without any key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_changes(before: DataFrame, after: DataFrame, decimals: int = 6) -> DataFrame:
    """Each different row whose number of copies differs, with ``before_count``, ``after_count`` and ``change``.

    Both tables have the same columns. Floating-point values are rounded to ``decimals`` first, and nulls equal each
    other. Copies are counted where they lie before any are shuffled, so no row's copies land in one task.
    """
    columns = [F.round(f.name, decimals).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
               else F.col(f.name) for f in before.schema.fields]
    rows = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    counts = rows.groupBy(*before.columns).agg(
        F.sum("_before").alias("before_count"), F.sum("_after").alias("after_count"))
    return counts.withColumn("change", F.col("after_count") - F.col("before_count")).where("change != 0")
