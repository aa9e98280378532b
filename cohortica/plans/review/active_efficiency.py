"""Campaign review: active users, payers and money from daily activity, per period and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.ratios import div_or_null
from cohortica.operators.filters import active_rows
from cohortica.operators.grids import literal_grid
from cohortica.operators.periods import tag_periods
from cohortica.plans.review.common import is_prepared, labelled_audience
from cohortica.sources.tables import Tables

CHANNELS = ("app", "sales", "total")
COUNT_COLS = ("active_users", "payers")


def period_activity(activity: DataFrame, req: CampaignRequest) -> DataFrame:
    """Distinct activity rows of both periods with ``period``, ``uid`` and ``channel``."""
    rows = tag_periods(activity, "day", req.period_windows(), kind="day").dropDuplicates()
    return active_rows(rows)


def user_channel_amounts(rows: DataFrame) -> DataFrame:
    """One row per period, user and channel (null channel kept) with the user's summed amount there."""
    return rows.groupBy("period", "uid", "channel").agg(F.sum(F.col("paid_amount").cast("decimal(18,2)")).alias("amt"))


def active_efficiency(activity: DataFrame, req: CampaignRequest) -> DataFrame:
    """Active users, payers, paid amount and ratios; always all periods x channels."""
    sums = [F.count("*").alias("active_users"), F.count_if(F.col("amt") > 0).alias("payers"), F.sum("amt").alias("paid")]
    if is_prepared(activity):
        cells = labelled_audience(activity).groupBy("period", "channel").agg(*sums)
    else:
        uc = user_channel_amounts(period_activity(activity, req))
        per_channel = uc.where(F.col("channel").isNotNull()).groupBy("period", "channel").agg(*sums)
        per_user = uc.groupBy("period", "uid").agg(
            F.sum(F.when(F.col("channel").isNotNull(), F.col("amt"))).alias("amt")
        )
        cells = per_channel.unionByName(per_user.groupBy("period").agg(*sums).withColumn("channel", F.lit("total")))
    grid = literal_grid(activity.sparkSession, period=list(req.periods), channel=list(CHANNELS))
    full = (
        grid.join(F.broadcast(cells), ["period", "channel"], "left")
        .fillna(0, subset=list(COUNT_COLS))
        .withColumn("paid_amount", F.coalesce(F.col("paid").cast("double"), F.lit(0.0)))
    )
    totals = full.where(F.col("channel") == "total").select(
        "period", F.col("active_users").alias("t_active"), F.col("payers").alias("t_payers"),
        F.col("paid_amount").alias("t_amount"),
    )
    return (
        full.join(F.broadcast(totals), "period", "left")
        .withColumn("conversion", div_or_null("payers", "active_users"))
        .withColumn("aov", div_or_null("paid_amount", "payers"))
        .withColumn("arpu", div_or_null("paid_amount", "active_users"))
        .withColumn("active_share", div_or_null("active_users", "t_active"))
        .withColumn("payer_share", div_or_null("payers", "t_payers"))
        .withColumn("amount_share", div_or_null("paid_amount", "t_amount"))
        .select("period", "channel", F.col("active_users").cast("bigint"), F.col("payers").cast("bigint"),
                "paid_amount", "conversion", "aov", "arpu", "active_share", "payer_share", "amount_share")
    )


def review_active_efficiency_job(spark, root: str) -> DataFrame:
    return active_efficiency(Tables(spark, root).activity_day, SUMMER_2026)


# Reference SQL for activity efficiency of the summer 2026 campaign, with an explicit six-cell grid.
ACTIVE_EFFICIENCY_SQL = """
WITH a AS (SELECT DISTINCT * FROM activity_day),
r AS (
  SELECT CASE WHEN day BETWEEN 20260701 AND 20260831 THEN 'current' ELSE 'last_year' END AS period,
         trim(user_id) AS uid,
         CASE channel_attr WHEN 'app' THEN 'app' WHEN 'telesales' THEN 'sales' END AS channel,
         CAST(paid_amount AS DECIMAL(18,2)) AS amt
  FROM a
  WHERE trim(user_id) <> '' AND (day BETWEEN 20260701 AND 20260831 OR day BETWEEN 20250701 AND 20250831)
),
uc AS (SELECT period, uid, channel, sum(amt) AS amt FROM r WHERE channel IS NOT NULL GROUP BY 1, 2, 3),
ut AS (SELECT period, uid, coalesce(sum(CASE WHEN channel IS NOT NULL THEN amt END), 0) AS amt FROM r GROUP BY 1, 2),
cells AS (
  SELECT period, channel, count(*) AS active_users, count(*) FILTER (WHERE amt > 0) AS payers, sum(amt) AS paid
  FROM uc GROUP BY 1, 2
  UNION ALL
  SELECT period, 'total', count(*), count(*) FILTER (WHERE amt > 0), sum(amt) FROM ut GROUP BY 1
),
grid AS (
  SELECT p.period, c.channel FROM (VALUES ('current'), ('last_year')) p(period)
  CROSS JOIN (VALUES ('app'), ('sales'), ('total')) c(channel)
),
f AS (
  SELECT g.period, g.channel, coalesce(active_users, 0) AS active_users, coalesce(payers, 0) AS payers,
         coalesce(CAST(paid AS DOUBLE), 0) AS paid_amount
  FROM grid g LEFT JOIN cells c ON g.period = c.period AND g.channel = c.channel
)
SELECT f.period, f.channel, f.active_users, f.payers, f.paid_amount,
       CASE WHEN f.active_users <> 0 THEN f.payers / f.active_users END AS conversion,
       CASE WHEN f.payers <> 0 THEN f.paid_amount / f.payers END AS aov,
       CASE WHEN f.active_users <> 0 THEN f.paid_amount / f.active_users END AS arpu,
       CASE WHEN t.active_users <> 0 THEN f.active_users / t.active_users END AS active_share,
       CASE WHEN t.payers <> 0 THEN f.payers / t.payers END AS payer_share,
       CASE WHEN t.paid_amount <> 0 THEN f.paid_amount / t.paid_amount END AS amount_share
FROM f JOIN f t ON t.period = f.period AND t.channel = 'total'
"""
