"""Target pacing: progress against stored daily targets, per channel."""

from __future__ import annotations

import calendar as _cal
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortica.config import Window as DayWindow
from cohortica.functions.dates import day_int_to_date
from cohortica.functions.ratios import div_or_null
from cohortica.operators.joins import attach_one_row
from cohortica.operators.series import calendar, running
from cohortica.plans.kpi import app_daily, sales_daily
from cohortica.sources.tables import Tables

AS_OF = dt.date(2026, 8, 10)
PACING_MONTH = dt.date(2026, 7, 1)


def month_window(first: dt.date) -> DayWindow:
    last = _cal.monthrange(first.year, first.month)[1]
    return DayWindow(first.replace(day=1), first.replace(day=last))


def channel_actuals(lines: DataFrame, crm: DataFrame, window: DayWindow) -> DataFrame:
    """Dense daily actuals for 'app', 'sales' and 'total' over a window (decimal amounts)."""
    spark = lines.sparkSession
    zero = F.lit(0).cast("decimal(18,2)")
    d = (
        calendar(spark, window)
        .join(app_daily(lines, window).select("day", "app_revenue"), "day", "left")
        .join(sales_daily(crm, window).select("day", "sales_revenue"), "day", "left")
        .select("day", F.coalesce("app_revenue", zero).alias("app"), F.coalesce("sales_revenue", zero).alias("sales"))
        .withColumn("total", F.col("app") + F.col("sales"))
    )
    return d.unpivot("day", ["app", "sales", "total"], "channel", "actual")


def distinct_targets(targets: DataFrame) -> DataFrame:
    """Rows equal in channel and day are copies; keep one, with the day as a date."""
    return targets.dropDuplicates(["channel", "date_sk"]).withColumn("day", day_int_to_date("date_sk"))


def channel_progress(targets: DataFrame, lines: DataFrame, crm: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest target row per channel on or before ``as_of``, with live month-to-date actuals preferred."""
    as_of_int = int(as_of.strftime("%Y%m%d"))
    latest = (
        distinct_targets(targets).where(F.col("date_sk") <= as_of_int)
        .groupBy("channel")
        .agg(F.max_by(F.struct("date_sk", "month_total_target", "cumulative_real_revenue"), "date_sk").alias("t"))
        .select("channel", "t.*")
    )
    mtd = DayWindow(as_of.replace(day=1), as_of)
    live = channel_actuals(lines, crm, mtd).groupBy("channel").agg(F.sum("actual").cast("double").alias("live"))
    days = _cal.monthrange(as_of.year, as_of.month)[1]
    out = (
        latest.join(live, "channel", "left")
        .withColumn("actual", F.when(F.col("live") > 0, F.col("live")).otherwise(F.col("cumulative_real_revenue")))
    )
    total = out.where(F.col("channel") == "total").agg(F.max("actual").alias("total_actual"))
    return (
        out.transform(attach_one_row, total)
        .select(
            "channel", "date_sk", F.col("month_total_target").alias("month_target"), "actual",
            F.lit(as_of.day / days).alias("time_progress"),
            div_or_null("actual", "month_total_target").alias("actual_progress"),
            div_or_null("actual", "total_actual").alias("channel_mix"),
        )
    )


def target_pacing(targets: DataFrame, lines: DataFrame, crm: DataFrame, month: dt.date) -> DataFrame:
    """Cumulative target against cumulative actual per channel and day of one month."""
    w = month_window(month)
    days = w.days
    actual = channel_actuals(lines, crm, w).withColumn("cum_actual", running("actual", "day", ["channel"]))
    t = distinct_targets(targets).where(F.col("day").between(F.lit(w.start), F.lit(w.end)))
    by_day = Window.partitionBy("channel").orderBy("day")
    prev = F.lag("cumulative_target_revenue").over(by_day)
    n = F.dayofmonth("day")
    target = F.col("month_total_target")
    ok = target.isNotNull() & (target != 0)
    out = (
        t.join(actual, ["channel", "day"], "inner")
        .withColumn("daily_target",
                    F.when(n == 1, F.col("cumulative_target_revenue"))
                    .otherwise(F.col("cumulative_target_revenue") - prev))
    )
    return out.select(
        "channel", "day", F.col("cumulative_target_revenue").alias("cum_target"),
        F.col("cum_actual").cast("double").alias("cum_actual"),
        (n / F.lit(days)).alias("time_progress"),
        F.when(ok, F.col("cumulative_target_revenue") / target).alias("planned_progress"),
        F.when(ok, F.col("cum_actual").cast("double") / target).alias("actual_progress"),
        (F.col("cum_actual").cast("double") / n * F.lit(days)).alias("forecast"),
        (F.col("actual").cast("double") - F.col("daily_target")).alias("daily_gap"),
        (F.col("cum_actual").cast("double") - F.col("cumulative_target_revenue")).alias("cum_gap"),
    )


def attainment_status(pacing: DataFrame) -> DataFrame:
    """Green at 95% or more, yellow from 80%, red below 80% or after two falling days (red wins)."""
    by_day = Window.partitionBy("channel").orderBy("day")
    a = div_or_null("cum_actual", "cum_target")
    df = pacing.select("channel", "day", a.alias("attainment"))
    y1 = F.lag("attainment", 1).over(by_day)
    y2 = F.lag("attainment", 2).over(by_day)
    falling = (F.col("attainment") < y1) & (y1 < y2)
    status = (
        F.when(F.col("attainment").isNull(), F.lit(None))
        .when((F.col("attainment") < 0.80) | F.coalesce(falling, F.lit(False)), "red")
        .when(F.col("attainment") >= 0.95, "green")
        .otherwise("yellow")
    )
    return df.withColumn("status", status)


def channel_progress_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return channel_progress(t.daily_targets, t.order_lines, t.crm_orders, AS_OF)


def target_pacing_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return target_pacing(t.daily_targets, t.order_lines, t.crm_orders, PACING_MONTH)


def attainment_status_job(spark, root: str) -> DataFrame:
    return attainment_status(target_pacing_job(spark, root))


_ACTUALS = """
l AS (SELECT DISTINCT * FROM order_lines),
app AS (
  SELECT CAST(paid_time AS DATE) AS day, sum(CAST(line_amount AS DECIMAL(18,2))) AS v FROM l
  WHERE channel_attr = 'app' AND paid_time IS NOT NULL GROUP BY 1
),
sales AS (
  SELECT CAST(pay_time AS DATE) AS day, sum(CAST(amount AS DECIMAL(18,2))) AS v FROM crm_orders
  WHERE NOT is_test AND worker_id IS NOT NULL AND worker_id <> 0 GROUP BY 1
),
cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{lo}', DATE '{hi}', INTERVAL 1 DAY) t(d)),
act AS (
  SELECT 'app' AS channel, cal.day, coalesce(app.v, 0) AS actual FROM cal LEFT JOIN app USING (day)
  UNION ALL SELECT 'sales', cal.day, coalesce(sales.v, 0) FROM cal LEFT JOIN sales USING (day)
  UNION ALL SELECT 'total', cal.day, coalesce(app.v, 0) + coalesce(sales.v, 0)
  FROM cal LEFT JOIN app USING (day) LEFT JOIN sales USING (day)
),
t AS (
  SELECT DISTINCT ON (channel, date_sk) *, strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM daily_targets
)"""

# Reference SQL for channel progress as of 10 August 2026.
CHANNEL_PROGRESS_SQL = "WITH " + _ACTUALS.format(lo="2026-08-01", hi="2026-08-10").strip() + """,
latest AS (
  SELECT * FROM t WHERE date_sk = (SELECT max(date_sk) FROM t t2 WHERE t2.channel = t.channel AND t2.date_sk <= 20260810)
),
live AS (SELECT channel, CAST(sum(actual) AS DOUBLE) AS live FROM act GROUP BY 1),
x AS (
  SELECT latest.channel, date_sk, month_total_target,
         CASE WHEN live > 0 THEN live ELSE cumulative_real_revenue END AS actual
  FROM latest LEFT JOIN live USING (channel)
)
SELECT channel, date_sk, month_total_target AS month_target, actual, 10.0 / 31 AS time_progress,
       CASE WHEN month_total_target <> 0 THEN actual / month_total_target END AS actual_progress,
       CASE WHEN (SELECT actual FROM x WHERE channel = 'total') <> 0
            THEN actual / (SELECT actual FROM x WHERE channel = 'total') END AS channel_mix
FROM x
"""

# Reference SQL for target pacing in July 2026.
TARGET_PACING_SQL = "WITH " + _ACTUALS.format(lo="2026-07-01", hi="2026-07-31").strip() + """,
c AS (SELECT channel, day, actual, sum(actual) OVER (PARTITION BY channel ORDER BY day) AS cum FROM act),
j AS (
  SELECT t.channel, t.day, t.cumulative_target_revenue AS ct, t.month_total_target AS mt, c.actual, c.cum,
         day(t.day) AS n,
         lag(t.cumulative_target_revenue) OVER (PARTITION BY t.channel ORDER BY t.day) AS prev
  FROM t JOIN c ON c.channel = t.channel AND c.day = t.day
  WHERE t.day BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
)
SELECT channel, day, ct AS cum_target, CAST(cum AS DOUBLE) AS cum_actual, n / 31 AS time_progress,
       CASE WHEN mt <> 0 THEN ct / mt END AS planned_progress,
       CASE WHEN mt <> 0 THEN CAST(cum AS DOUBLE) / mt END AS actual_progress,
       CAST(cum AS DOUBLE) / n * 31 AS forecast,
       CAST(actual AS DOUBLE) - CASE WHEN n = 1 THEN ct ELSE ct - prev END AS daily_gap,
       CAST(cum AS DOUBLE) - ct AS cum_gap
FROM j
"""

# Reference SQL for the July 2026 attainment status.
ATTAINMENT_STATUS_SQL = """
WITH p AS (""" + TARGET_PACING_SQL + """),
a AS (
  SELECT channel, day, CASE WHEN cum_target <> 0 THEN cum_actual / cum_target END AS att FROM p
),
b AS (
  SELECT *, lag(att, 1) OVER (PARTITION BY channel ORDER BY day) AS y1,
         lag(att, 2) OVER (PARTITION BY channel ORDER BY day) AS y2 FROM a
)
SELECT channel, day, att AS attainment,
       CASE WHEN att IS NULL THEN NULL
            WHEN att < 0.8 OR (att < y1 AND y1 < y2) THEN 'red'
            WHEN att >= 0.95 THEN 'green' ELSE 'yellow' END AS status
FROM b
"""
