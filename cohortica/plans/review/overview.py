"""Campaign review: revenue overview, service-team revenue and target attainment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.labels import service_channel
from cohortica.functions.ratios import div_or_null, money_sum
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.operators.joins import attach_one_row
from cohortica.operators.periods import tag_periods
from cohortica.plans.review.common import is_prepared
from cohortica.sources.tables import Tables

LINE_COLS = ["line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
             "is_test_user"]


def campaign_lines(lines: DataFrame, req: CampaignRequest, channel_filter: bool = True, extra=()) -> DataFrame:
    """Valid lines of both periods with ``period``, ``channel`` and ``uid``, one row per line."""
    if is_prepared(lines):
        return lines.where(F.col("channel").isNotNull()) if channel_filter else lines
    cols = list(dict.fromkeys(LINE_COLS + list(extra)))
    df = tag_periods(lines.select(*cols), "paid_time", req.period_windows())
    return distinct_lines(valid_lines(df, channel_filter=channel_filter))


def with_total(df: DataFrame, keys: list[str], aggs: list, channel: str = "channel") -> DataFrame:
    """Aggregate per channel and again over all channels as 'total'.

    One grouping-sets aggregate: distinct counts on the total are recounted,
    never summed from the channels. ``grouping()`` separates the total from a
    null channel.
    """
    g = df.groupingSets([keys + [channel], keys], *keys, channel).agg(*aggs, F.grouping(channel).alias("_gt"))
    return g.withColumn(channel, F.when(F.col("_gt") == 1, F.lit("total")).otherwise(F.col(channel))).drop("_gt")


def channel_revenue(lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Revenue per period and channel (no grid)."""
    return with_total(campaign_lines(lines, req), ["period"], [money_sum("line_amount").alias("revenue")]).select(
        "period", "channel", "revenue")


def _different(valid: DataFrame, col: str, name: str) -> DataFrame:
    """How many different values of ``col`` each period and channel has, and the period in total.

    Each value is one row with the channels that it occurs in, so it is moved once instead of once per total.
    """
    found = [F.max(F.when(F.col("channel") == c, F.lit(c))) for c in ("app", "sales")]
    values = valid.where(F.col(col).isNotNull()).groupBy("period", col).agg(
        F.array_compact(F.array(*found, F.lit("total"))).alias("_channels"))
    return values.select("period", F.explode("_channels").alias("channel")).groupBy("period", "channel").agg(
        F.count("*").alias(name))


def overview(lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Revenue, distinct orders and distinct buyers per period and channel (no grid)."""
    valid = campaign_lines(lines, req)
    out = channel_revenue(lines, req).join(_different(valid, "order_id", "orders"), ["period", "channel"], "left").join(
        _different(valid, "uid", "buyers"), ["period", "channel"], "left")
    return out.select("period", "channel", "revenue", F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
                      F.coalesce("buyers", F.lit(0).cast("long")).alias("buyers"))


def service_revenue(lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Revenue credited to owning service teams against business revenue, per period and channel."""
    v = campaign_lines(lines, req, channel_filter=False, extra=["team_names"])
    svc = v.withColumn("service", service_channel("team_names")).where(F.col("service").isNotNull())
    s = with_total(svc, ["period"], [money_sum("line_amount").alias("service_revenue")], channel="service")
    s = s.withColumnRenamed("service", "channel")
    b = channel_revenue(lines, req).withColumnRenamed("revenue", "business_revenue")
    return (
        s.join(b, ["period", "channel"], "inner")
        .withColumn("non_service_revenue", F.col("business_revenue") - F.col("service_revenue"))
        .select("period", "channel", "service_revenue", "business_revenue", "non_service_revenue")
    )


def target_attainment(overview_df: DataFrame, req: CampaignRequest) -> DataFrame:
    """Current total revenue against the target, with gap and clamped time progress."""
    spark = overview_df.sparkSession
    elapsed = (req.as_of - req.current.start).days + 1
    progress = min(max(elapsed / req.current.days, 0.0), 1.0)
    achieved = (
        overview_df.where((F.col("period") == "current") & (F.col("channel") == "total"))
        .agg(F.sum("revenue").alias("achieved"))
    )
    base = spark.range(1).select(F.lit(float(req.target)).alias("target"), F.lit(progress).alias("time_progress"))
    return (
        base.transform(attach_one_row, achieved)
        .withColumn("achieved", F.coalesce(F.col("achieved"), F.lit(0.0)))
        .withColumn("attainment", div_or_null("achieved", "target"))
        .withColumn("gap", F.col("target") - F.col("achieved"))
        .withColumn("progress_gap", F.col("attainment") - F.col("time_progress"))
        .select("target", "achieved", "attainment", "gap", "time_progress", "progress_gap")
    )


# Reference SQL for the overview of the summer 2026 campaign, written plainly with UNION ALL.
OVERVIEW_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT CASE WHEN paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
              THEN 'current' ELSE 'last_year' END AS period,
         CASE WHEN channel_attr = 'app' THEN 'app' ELSE 'sales' END AS channel,
         order_id, trim(user_id) AS uid, line_amount
  FROM l
  WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39
    AND channel_attr IN ('app', 'telesales')
    AND ((paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01')
      OR (paid_time >= TIMESTAMP '2025-07-01' AND paid_time < TIMESTAMP '2025-09-01'))
)
SELECT period, channel, CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT uid) AS buyers
FROM v GROUP BY period, channel
UNION ALL
SELECT period, 'total', CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE),
       count(DISTINCT order_id), count(DISTINCT uid)
FROM v GROUP BY period
"""

# Reference SQL for service-team revenue of the summer 2026 campaign.
SERVICE_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
base AS (
  SELECT CASE WHEN paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
              THEN 'current' ELSE 'last_year' END AS period,
         channel_attr, team_names, order_id, trim(user_id) AS uid, line_amount
  FROM l
  WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39
    AND ((paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01')
      OR (paid_time >= TIMESTAMP '2025-07-01' AND paid_time < TIMESTAMP '2025-09-01'))
),
svc AS (
  SELECT period, line_amount,
         CASE WHEN list_contains(team_names, 'app_service_a') OR list_contains(team_names, 'app_service_b') THEN 'app'
              WHEN list_contains(team_names, 'tele_north') OR list_contains(team_names, 'tele_south')
                OR list_contains(team_names, 'tele_renewal') THEN 'sales' END AS channel
  FROM base
),
s AS (
  SELECT period, channel, sum(CAST(line_amount AS DECIMAL(18,2))) AS amt FROM svc WHERE channel IS NOT NULL GROUP BY 1, 2
  UNION ALL
  SELECT period, 'total', sum(CAST(line_amount AS DECIMAL(18,2))) FROM svc WHERE channel IS NOT NULL GROUP BY 1
),
b AS (
  SELECT period, CASE WHEN channel_attr = 'app' THEN 'app' ELSE 'sales' END AS channel,
         sum(CAST(line_amount AS DECIMAL(18,2))) AS amt
  FROM base WHERE channel_attr IN ('app', 'telesales') GROUP BY 1, 2
  UNION ALL
  SELECT period, 'total', sum(CAST(line_amount AS DECIMAL(18,2))) FROM base
  WHERE channel_attr IN ('app', 'telesales') GROUP BY 1
)
SELECT s.period, s.channel, CAST(s.amt AS DOUBLE) AS service_revenue, CAST(b.amt AS DOUBLE) AS business_revenue,
       CAST(b.amt AS DOUBLE) - CAST(s.amt AS DOUBLE) AS non_service_revenue
FROM s JOIN b ON s.period = b.period AND s.channel = b.channel
"""

# Reference SQL for target attainment of the summer 2026 campaign (target 150,000,000, as of 10 August).
TARGET_ATTAINMENT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
a AS (
  SELECT coalesce(CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS achieved
  FROM l
  WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39 AND channel_attr IN ('app', 'telesales')
    AND paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
)
SELECT 150000000.0 AS target, achieved, achieved / 150000000.0 AS attainment, 150000000.0 - achieved AS gap,
       least(greatest(41.0 / 62.0, 0), 1) AS time_progress,
       achieved / 150000000.0 - least(greatest(41.0 / 62.0, 0), 1) AS progress_gap
FROM a
"""


def review_overview_job(spark, root: str) -> DataFrame:
    return overview(Tables(spark, root).order_lines, SUMMER_2026)


def review_service_revenue_job(spark, root: str) -> DataFrame:
    return service_revenue(Tables(spark, root).order_lines, SUMMER_2026)


def review_target_attainment_job(spark, root: str) -> DataFrame:
    return target_attainment(overview(Tables(spark, root).order_lines, SUMMER_2026), SUMMER_2026)
