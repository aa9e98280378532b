"""Monthly views with last-year columns, and revenue contribution by product, layer and channel.

``monthly_views`` computes full-month and month-to-date figures of every
month in one pass over user-months, then emits three views: FULL_MONTH,
MTD (each month cut at the report day's day of month) and MIX (month to date
for the report month, full months otherwise), each with the same month a year
earlier alongside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.ratios import div_or_null
from cohortica.plans.growth import activity_rows
from cohortica.plans.review.common import period_labels, period_lines, with_total_channel
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"
REPORT_DAY = dt.date(2026, 8, 10)
VIEWS = ("FULL_MONTH", "MTD", "MIX")


def month_figures(activity: DataFrame, report_day: dt.date) -> DataFrame:
    """Per month: full-month and month-to-date active users, payers and paid amount."""
    rows = activity_rows(activity)
    mtd = F.dayofmonth("date") <= F.lit(report_day.day)
    um = rows.groupBy("uid", "month").agg(
        F.sum(F.col("paid_amount").cast(DEC)).alias("amt"),
        F.sum(F.when(mtd, F.col("paid_amount").cast(DEC))).alias("amt_mtd"),
        F.max(mtd).alias("active_mtd"),
    )
    return um.groupBy("month").agg(
        F.count("*").alias("full_active"), F.count_if(F.col("amt") > 0).alias("full_payers"),
        F.sum("amt").cast("double").alias("full_amount"),
        F.count_if("active_mtd").alias("mtd_active"), F.count_if(F.col("amt_mtd") > 0).alias("mtd_payers"),
        F.coalesce(F.sum("amt_mtd"), F.lit(0)).cast("double").alias("mtd_amount"),
    )


def monthly_views(activity: DataFrame, report_day: dt.date = REPORT_DAY) -> DataFrame:
    figs = month_figures(activity, report_day)
    report_month = report_day.replace(day=1)
    use_mtd = {"FULL_MONTH": F.lit(False), "MTD": F.lit(True), "MIX": F.col("month") == F.lit(report_month)}
    parts = []
    for view in VIEWS:
        m = use_mtd[view]
        parts.append(figs.select(
            F.lit(view).alias("view"), "month",
            F.when(m, F.col("mtd_active")).otherwise(F.col("full_active")).alias("active_users"),
            F.when(m, F.col("mtd_payers")).otherwise(F.col("full_payers")).alias("payers"),
            F.when(m, F.col("mtd_amount")).otherwise(F.col("full_amount")).alias("paid_amount"),
        ))
    v = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # A last-year figure follows the rule of the row it is compared with: month to date exactly when
    # that row (one year later) is month to date.
    shifted = figs.withColumn("month", F.add_months("month", 12))
    ly_rows = []
    for view in VIEWS:
        m = use_mtd[view]
        ly_rows.append(shifted.select(
            F.lit(view).alias("view"), "month",
            F.when(m, F.col("mtd_active")).otherwise(F.col("full_active")).alias("ly_active_users"),
            F.when(m, F.col("mtd_payers")).otherwise(F.col("full_payers")).alias("ly_payers"),
            F.when(m, F.col("mtd_amount")).otherwise(F.col("full_amount")).alias("ly_paid_amount"),
        ))
    ly = ly_rows[0].unionByName(ly_rows[1]).unionByName(ly_rows[2])
    out = v.join(ly, ["view", "month"], "left")
    return out.select(
        "view", "month", F.col("active_users").cast("bigint"), F.col("payers").cast("bigint"), "paid_amount",
        div_or_null("payers", "active_users").alias("conversion"),
        F.col("ly_active_users").cast("bigint"), F.col("ly_payers").cast("bigint"), "ly_paid_amount",
        div_or_null(F.col("active_users") - F.col("ly_active_users"), "ly_active_users").alias("active_yoy"),
        div_or_null(F.col("payers") - F.col("ly_payers"), "ly_payers").alias("payers_yoy"),
        div_or_null(F.col("paid_amount") - F.col("ly_paid_amount"), "ly_paid_amount").alias("amount_yoy"),
    )


def monthly_views_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_views(Tables(spark, root).activity_day)


def revenue_contribution(activity: DataFrame, lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Revenue, shares, buyer rates and yearly change by product category and by user layer, per channel."""
    v = with_total_channel(period_lines(lines, req, ["category_l1"]))
    labels = period_labels(activity, req).select("period", "uid", "layer")
    per_user = v.groupBy("period", "channel", "uid", "category_l1").agg(
        F.sum(F.col("line_amount").cast(DEC)).alias("rev"), F.count_distinct("order_id").alias("orders"))
    base = per_user.join(labels, ["period", "uid"], "left").withColumn(
        "layer", F.coalesce("layer", F.lit("unmapped")))
    g = base.groupingSets([["period", "channel", "category_l1"], ["period", "channel", "layer"]],
                          "period", "channel", "category_l1", "layer").agg(
        F.sum("rev").alias("rev"), F.sum("orders").alias("orders"), F.count_distinct("uid").alias("buyers"),
        F.grouping("category_l1").alias("_gp"))
    g = g.select("period", "channel", F.when(F.col("_gp") == 0, F.lit("product")).otherwise(F.lit("layer"))
                 .alias("dimension"), F.coalesce("category_l1", "layer").alias("value"), "rev", "orders", "buyers")
    totals = v.groupBy("period", "channel").agg(F.sum(F.col("line_amount").cast(DEC)).alias("t_rev"),
                                                 F.count_distinct("uid").alias("t_buyers"))
    g = g.join(F.broadcast(totals), ["period", "channel"], "left")
    keys = ["channel", "dimension", "value"]

    def at(period, col):
        return F.max(F.when(F.col("period") == period, F.col(col)))

    p = g.groupBy(*keys).agg(
        at("current", "rev").cast("double").alias("revenue"), at("last_year", "rev").cast("double").alias("ly_revenue"),
        at("current", "orders").alias("orders"), at("current", "buyers").alias("buyers"),
        at("current", "t_rev").cast("double").alias("_t"), at("last_year", "t_rev").cast("double").alias("_lt"),
        at("current", "t_buyers").alias("_tb"),
    )
    return p.select(
        *keys, F.coalesce("revenue", F.lit(0.0)).alias("revenue"), F.coalesce("ly_revenue", F.lit(0.0)).alias(
            "ly_revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        div_or_null("revenue", "_t").alias("revenue_share"), div_or_null("ly_revenue", "_lt").alias("ly_revenue_share"),
        div_or_null("buyers", "_tb").alias("buyer_rate"), div_or_null("revenue", "buyers").alias("aov"),
        div_or_null(F.col("revenue") - F.col("ly_revenue"), "ly_revenue").alias("revenue_yoy"),
    )


def revenue_contribution_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return revenue_contribution(t.activity_day, t.order_lines, SUMMER_2026)
