"""A saved monthly revenue report that is kept current as order lines arrive.

Each batch of lines adds to the months its lines were paid in. Only those months are computed again, from the lines
kept for them, and only their part of the saved report is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.functions.dates import month_of
from cohortica.functions.ratios import money_sum
from cohortica.operators.filters import valid_lines
from cohortica.sources.export import read_partitions, replace_partitions

LINE_COLUMNS = ["line_id", "order_id", "uid", "category_l1", "line_amount", "paid_time"]


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Orders, buyers and revenue per ``month`` and category, and in how many batches the month's lines came."""
    batches = lines.groupBy("month").agg(F.count_distinct("batch").alias("revisions"))
    report = lines.select("month", *LINE_COLUMNS).distinct().groupBy("month", "category_l1").agg(
        F.count_distinct("order_id").alias("orders"), F.count_distinct("uid").alias("buyers"),
        money_sum("line_amount").alias("revenue"))
    return report.join(batches, "month")


def add_batch(lines: DataFrame, batch: str, target: str) -> list:
    """Add a batch of order lines to the report saved under ``target``; return the months that were replaced.

    ``batch`` names the lines: a batch that comes again, after a stop or by mistake, leaves the report as it was.
    Valid lines are kept by paid month, so a batch costs what its months cost, not the whole history.
    """
    spark = lines.sparkSession
    valid = valid_lines(lines.where("paid_time IS NOT NULL")).select(
        *LINE_COLUMNS, month_of("paid_time").alias("month"), F.lit(batch).alias("batch")).distinct()
    valid.hint("rebalance", "month").write.mode("append").partitionBy("batch", "month").parquet(f"{target}/lines")
    kept = spark.read.schema(valid.schema).parquet(f"{target}/lines")
    months = [r.month for r in kept.where(F.col("batch") == batch).select("month").distinct().collect()]
    if months:
        replace_partitions(monthly_revenue(kept.where(F.col("month").isin(months))), f"{target}/report", "month")
    return months


def saved_monthly_report(spark: SparkSession, target: str) -> DataFrame:
    """The report as saved by :func:`add_batch`."""
    return read_partitions(spark, f"{target}/report", "month").select(
        "month", "category_l1", "orders", "buyers", "revenue", "revisions")
