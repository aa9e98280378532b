"""The daily campaign dashboard: one dense row per day with every headline KPI, and its summary.

Each KPI is a small day-grain aggregate (at most one row per campaign day), so
joining them on ``day`` and running windows over the joined series is cheap
at any data volume; the heavy work is the per-KPI aggregation, which scans
only the columns and days it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, Window
from cohortica.functions.labels import series_class
from cohortica.functions.ratios import div_or_null, money_sum
from cohortica.operators.joins import attach_one_row
from cohortica.operators.series import across_months, calendar, carry_forward, running, running_with_resets
from cohortica.plans import kpi
from cohortica.plans.pacing import distinct_targets
from cohortica.sources.tables import Tables

CAMPAIGN = SUMMER_2026.current
DEPOSIT_WINDOW = Window("2026-05-01", "2026-06-30")
RESERVOIR_WINDOW = Window("2026-04-01", "2026-06-30")
REPORT_DAY = dt.date(2026, 8, 31)

EARLY_SERIES = "early_series"
EXTENDED = "multi"


def early_series_share(lines: DataFrame, window: Window) -> DataFrame:
    """Per day: early-series orders, the extended (multi-subject) ones among them, their share and revenue.

    An early-series line has the ``early_series`` series in ``category_l2``;
    it is extended when its ``category_l3`` ends in ``multi``. Valid lines of
    both channels count, each line once.
    """
    v = kpi.window_valid_lines(lines, window, ["category_l2", "category_l3"])
    series = F.element_at(F.split("category_l2", "/"), -1) == EARLY_SERIES
    extended = series & (F.element_at(F.split("category_l3", "/"), -1) == EXTENDED)
    daily = v.where(series).groupBy("day").agg(
        F.count_distinct("order_id").alias("series_orders"),
        F.count_distinct(F.when(extended, F.col("order_id"))).alias("extended_orders"),
        money_sum("line_amount").alias("series_revenue"),
        money_sum(F.when(extended, F.col("line_amount"))).alias("extended_revenue"),
    )
    out = calendar(lines.sparkSession, window).join(daily, "day", "left")
    return out.select(
        "day",
        F.coalesce("series_orders", F.lit(0)).cast("bigint").alias("series_orders"),
        F.coalesce("extended_orders", F.lit(0)).cast("bigint").alias("extended_orders"),
        div_or_null("extended_orders", "series_orders").alias("extended_share"),
        F.coalesce("series_revenue", F.lit(0.0)).alias("series_revenue"),
        F.coalesce("extended_revenue", F.lit(0.0)).alias("extended_revenue"),
    )


def early_series_mix(lines: DataFrame, window: Window) -> DataFrame:
    """Orders, buyers and revenue of early-series lines per product class and channel over a window."""
    v = kpi.window_valid_lines(lines, window, ["category_l2", "subject"]).withColumn("class", series_class())
    v = v.where(F.col("class").isNotNull())
    v = v.withColumn("channel", F.explode(F.array(F.col("channel"), F.lit("total"))))
    g = v.groupBy("channel", "class").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"), F.count_distinct("uid").cast("bigint").alias(
            "buyers"), money_sum("line_amount").alias("revenue"))
    totals = g.groupBy("channel").agg(F.sum("orders").alias("_o"), F.sum("revenue").alias("_r"))
    return g.join(F.broadcast(totals), "channel").select(
        "channel", "class", "orders", "buyers", "revenue", div_or_null("orders", "_o").alias("order_share"),
        div_or_null("revenue", "_r").alias("revenue_share"))


def _revenue_total(lines: DataFrame, crm: DataFrame, window: Window) -> DataFrame:
    app = kpi.app_daily(lines, window).agg(F.sum("app_revenue").alias("app"))
    sales = kpi.sales_daily(crm, window).agg(F.sum("sales_revenue").alias("sales"))
    both = attach_one_row(app, sales)
    return both.select(
        F.coalesce(F.col("app"), F.lit(0)).cast("double").alias("app_revenue"),
        F.coalesce(F.col("sales"), F.lit(0)).cast("double").alias("sales_revenue"),
    ).withColumn("revenue", F.col("app_revenue") + F.col("sales_revenue"))


def last_year_comparators(lines: DataFrame, crm: DataFrame, activity: DataFrame, campaign: Window = CAMPAIGN,
                          deposit: Window = DEPOSIT_WINDOW) -> DataFrame:
    """Last year's revenue, deposit-tail revenue share and high-value renewal over the shifted windows.

    The windows move back one year; the tail and renewal rules are the same as
    this year's daily curves, applied to last year's data.
    """
    ly = Window(kpi.year_earlier(campaign.start), kpi.year_earlier(campaign.end))
    ly_deposit = Window(kpi.year_earlier(deposit.start), kpi.year_earlier(deposit.end))
    rev = _revenue_total(lines, crm, ly)
    tail = kpi.deposit_tail_curve(lines, ly_deposit, ly).agg(
        F.sum("tail_users").alias("tail_users"), F.sum("tail_revenue").alias("tail_revenue"))
    renewal = kpi.high_value_renewal(activity, lines, ly).agg(
        F.sum("renewed").alias("renewed_user_days"), F.sum("hv_active").alias("hv_user_days"),
        F.sum("revenue").alias("renewal_revenue"))
    out = attach_one_row(attach_one_row(rev, tail), renewal)
    return out.select(
        F.lit(ly.start).alias("window_start"), F.lit(ly.end).alias("window_end"),
        "app_revenue", "sales_revenue", "revenue",
        F.col("tail_users").cast("bigint"), F.col("tail_revenue").cast("double"),
        div_or_null("tail_revenue", "revenue").alias("tail_revenue_share"),
        F.col("renewed_user_days").cast("bigint"), F.col("hv_user_days").cast("bigint"),
        div_or_null("renewed_user_days", "hv_user_days").alias("renewal_rate"),
        F.col("renewal_revenue").cast("double"),
    )


def daily_kpi_series(lines: DataFrame, crm: DataFrame, regs: DataFrame, activity: DataFrame, targets: DataFrame,
                     campaign: Window = CAMPAIGN, deposit: Window = DEPOSIT_WINDOW,
                     reservoir: Window = RESERVOIR_WINDOW, report_day: dt.date = REPORT_DAY) -> DataFrame:
    """One dense row per campaign day up to the report day (capped at the campaign end).

    Flows (revenue, registrations, tail buyers, conversions, renewals) are
    per day with running totals; the cumulative target counts from the campaign's start
    and is carried forward over days without a target row.
    """
    end = min(report_day, campaign.end)
    window = Window(campaign.start, end)
    spark = lines.sparkSession
    rev = kpi.daily_revenue(lines, crm, window)
    new = kpi.daily_new_users(regs, window).select("day", "new_users", "last_year_new_users")
    tail = kpi.deposit_tail_curve(lines, deposit, window).select("day", "tail_users", "tail_revenue")
    conv = kpi.reservoir_conversion_curve(lines, reservoir, window).where(F.col("series") == "from_campaign").select(
        "day", "converted_users", F.col("revenue").alias("conversion_revenue"))
    fam = kpi.family_share(lines, window).select("day", "bundle_orders", "family_orders", "family_revenue")
    early = early_series_share(lines, window).select("day", "series_orders", "extended_orders")
    hv = kpi.high_value_renewal(activity, lines, window).select(
        "day", "hv_active", "renewed", F.col("revenue").alias("renewal_revenue"))
    tgt = distinct_targets(targets).where(F.col("channel") == "total").select(
        "day", F.col("cumulative_target_revenue").alias("cum_target"),
        F.col("cumulative_real_revenue").alias("stored_cum_revenue"))
    out = calendar(spark, window)
    for part in (rev, new, tail, conv, fam, early, hv):
        out = out.join(part, "day", "left")
    out = out.join(tgt, "day", "left")
    # Stored targets and actuals restart every month, so they are completed within it and then added up. The
    # reported actual restarts from the stored value wherever one is given (a stale 0 is not).
    out = out.withColumn("_month", F.trunc("day", "month"))
    out = carry_forward(out, ["cum_target"], "day", ["_month"], zero_is_missing=False)
    out = running_with_resets(out, "revenue", "stored_cum_revenue", "day", "reported_cum_revenue", ["_month"])
    out = across_months(out, ["cum_target", "reported_cum_revenue"], "day")
    flows = ["new_users", "tail_users", "converted_users", "renewed", "hv_active"]
    for c in flows:
        out = out.withColumn(f"cum_{c}", running(c, "day"))
    for c in ("tail_revenue", "conversion_revenue", "renewal_revenue", "family_revenue"):
        out = out.withColumn(f"cum_{c}", running(c, "day"))
    return out.select(
        "day", "app_revenue", "sales_revenue", "revenue", "cum_revenue",
        "new_users", "last_year_new_users", "cum_new_users",
        "tail_users", "cum_tail_users", "tail_revenue", "cum_tail_revenue",
        "converted_users", "cum_converted_users", "conversion_revenue", "cum_conversion_revenue",
        "bundle_orders", "family_orders", div_or_null("family_orders", "bundle_orders").alias("family_share"),
        "family_revenue", "cum_family_revenue",
        "series_orders", "extended_orders", div_or_null("extended_orders", "series_orders").alias("extended_share"),
        "hv_active", "renewed", div_or_null("renewed", "hv_active").alias("renewal_rate"),
        "cum_hv_active", "cum_renewed", div_or_null("cum_renewed", "cum_hv_active").alias("cum_renewal_rate"),
        "renewal_revenue", "cum_renewal_revenue",
        F.col("cum_target").cast("double").alias("cum_target"),
        div_or_null("cum_revenue", "cum_target").alias("target_progress"),
        F.col("reported_cum_revenue").cast("double").alias("reported_cum_revenue"),
    ).orderBy("day")


def kpi_summary(daily: DataFrame, last_year: DataFrame, campaign_target: float) -> DataFrame:
    """One row: flow totals, last-day levels, target progress and year-on-year gaps of the daily series."""
    sums = daily.agg(
        F.max("day").alias("report_day"), F.count("*").alias("days"),
        F.sum("app_revenue").alias("app_revenue"), F.sum("sales_revenue").alias("sales_revenue"),
        F.sum("revenue").alias("revenue"), F.sum("new_users").alias("new_users"),
        F.sum("last_year_new_users").alias("last_year_new_users"), F.sum("tail_users").alias("tail_users"),
        F.sum("tail_revenue").alias("tail_revenue"), F.sum("converted_users").alias("converted_users"),
        F.sum("bundle_orders").alias("bundle_orders"), F.sum("family_orders").alias("family_orders"),
        F.sum("renewed").alias("renewed_user_days"), F.sum("hv_active").alias("hv_user_days"),
        F.max_by("cum_target", "day").alias("cum_target"),
    )
    out = attach_one_row(sums, last_year.select(
        F.col("revenue").alias("ly_revenue"), F.col("tail_revenue_share").alias("ly_tail_revenue_share"),
        F.col("renewal_rate").alias("ly_renewal_rate")))
    tail_share = div_or_null("tail_revenue", "revenue")
    renewal = div_or_null("renewed_user_days", "hv_user_days")
    return out.select(
        "report_day", "days", "app_revenue", "sales_revenue", "revenue",
        F.lit(float(campaign_target)).alias("campaign_target"),
        div_or_null("revenue", F.lit(float(campaign_target))).alias("campaign_progress"),
        F.col("cum_target").cast("double").alias("cum_target"),
        div_or_null("revenue", "cum_target").alias("target_progress"),
        (F.col("revenue") - F.col("cum_target")).alias("target_gap"),
        "new_users", "last_year_new_users",
        div_or_null(F.col("new_users") - F.col("last_year_new_users"), "last_year_new_users").alias("new_users_yoy"),
        "tail_users", "tail_revenue", tail_share.alias("tail_revenue_share"),
        "converted_users", "bundle_orders", "family_orders",
        div_or_null("family_orders", "bundle_orders").alias("family_share"),
        renewal.alias("renewal_rate"),
        "ly_revenue", div_or_null(F.col("revenue") - F.col("ly_revenue"), "ly_revenue").alias("revenue_yoy"),
        "ly_tail_revenue_share", (tail_share - F.col("ly_tail_revenue_share")).alias("tail_share_gap"),
        "ly_renewal_rate", (renewal - F.col("ly_renewal_rate")).alias("renewal_rate_gap"),
    )


def early_series_share_job(spark: SparkSession, root: str) -> DataFrame:
    return early_series_share(Tables(spark, root).order_lines, CAMPAIGN)


def early_series_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return early_series_mix(Tables(spark, root).order_lines, CAMPAIGN)


def last_year_comparators_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return last_year_comparators(t.order_lines, t.crm_orders, t.activity_day)


def _daily(t: Tables) -> DataFrame:
    return daily_kpi_series(t.order_lines, t.crm_orders, t.registrations, t.activity_day, t.daily_targets)


def daily_kpi_series_job(spark: SparkSession, root: str) -> DataFrame:
    return _daily(Tables(spark, root))


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ly = last_year_comparators(t.order_lines, t.crm_orders, t.activity_day)
    return kpi_summary(_daily(t), ly, SUMMER_2026.target)


# Reference SQL (DuckDB) for the early-series share.
EARLY_SERIES_SHARE_SQL = """
WITH v AS (
  SELECT DISTINCT line_id, order_id, line_amount, CAST(paid_time AS DATE) AS day, category_l2, category_l3
  FROM order_lines
  WHERE paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
    AND nullif(trim(user_id), '') IS NOT NULL AND is_test_user = 0 AND list_price >= 39
    AND channel_attr IN ('app', 'telesales') AND split_part(category_l2, '/', -1) = 'early_series'),
d AS (SELECT day, count(DISTINCT order_id) AS so,
             count(DISTINCT CASE WHEN split_part(category_l3, '/', -1) = 'multi' THEN order_id END) AS eo,
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS sr,
             CAST(sum(CASE WHEN split_part(category_l3, '/', -1) = 'multi' THEN CAST(line_amount AS DECIMAL(18,2)) END)
                  AS DOUBLE) AS er
      FROM v GROUP BY day),
cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-01', DATE '2026-09-01', INTERVAL 1 DAY) t(d))
SELECT cal.day, coalesce(so, 0), coalesce(eo, 0), CASE WHEN so > 0 THEN eo / so END, coalesce(sr, 0), coalesce(er, 0)
FROM cal LEFT JOIN d USING (day)
"""

# Reference SQL (DuckDB) for the early-series mix.
EARLY_SERIES_MIX_SQL = """
WITH v AS (
  SELECT DISTINCT line_id, order_id, nullif(trim(user_id), '') AS uid, line_amount,
         CASE channel_attr WHEN 'app' THEN 'app' ELSE 'sales' END AS channel,
         CASE WHEN lower(trim(subject)) IN ('math', 'chinese', 'english') THEN lower(trim(subject))
              WHEN lower(trim(subject)) = 'math+chinese+english' THEN 'three_subject_pack'
              WHEN lower(trim(subject)) = 'full_plan' THEN 'full_plan' END AS class
  FROM order_lines
  WHERE paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
    AND nullif(trim(user_id), '') IS NOT NULL AND is_test_user = 0 AND list_price >= 39
    AND channel_attr IN ('app', 'telesales') AND category_l2 LIKE '%/early_series'),
c AS (SELECT * FROM v WHERE class IS NOT NULL),
g AS (SELECT channel, class, count(DISTINCT order_id) AS o, count(DISTINCT uid) AS b,
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS r FROM c GROUP BY 1, 2
      UNION ALL
      SELECT 'total', class, count(DISTINCT order_id), count(DISTINCT uid),
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) FROM c GROUP BY 2)
SELECT channel, class, o, b, r, o / sum(o) OVER (PARTITION BY channel), r / sum(r) OVER (PARTITION BY channel) FROM g
"""
