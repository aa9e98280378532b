"""Monthly cohorts of lead-in buyers and their way to a bundle, by the product rules of each year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from cohortica.functions.dates import month_of
from cohortica.functions.labels import LEAD_IN_RULES, ProductRule, is_bundle, product_class_on
from cohortica.functions.ratios import div_or_null
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.sources.tables import Tables

LAST_MONTH = dt.date(2026, 8, 1)


def lead_in_cohorts(lines: DataFrame, last_month: dt.date = LAST_MONTH,
                    rules: tuple[ProductRule, ...] = LEAD_IN_RULES) -> DataFrame:
    """Upgrades and revenue of each month's first-time lead-in buyers, month by month up to ``last_month``.

    A user belongs to the month of their first lead-in purchase. Later bundle lines are upgrades unless they are
    lead-in lines themselves. A user's lines are reduced to months before cohorts are summed.
    """
    paid = distinct_lines(valid_lines(lines.where("paid_time IS NOT NULL"), min_price=None).select(
        "line_id", "uid", "paid_time", "list_price", is_bundle().alias("is_bundle"),
        F.col("line_amount").cast("decimal(18,2)").alias("amount"),
        product_class_on(F.to_date("paid_time"), rules).isNotNull().alias("is_lead_in")))
    anchors = paid.where("is_lead_in").groupBy("uid").agg(F.min("paid_time").alias("anchor"))
    upgrades = paid.where("is_bundle AND NOT is_lead_in AND list_price >= 39").join(anchors, "uid").where(
        "paid_time >= anchor")

    user_months = upgrades.groupBy("uid", month_of("anchor").alias("cohort"), month_of("paid_time").alias("month")).agg(
        F.sum("amount").alias("amount"))
    first = F.min("month").over(W.partitionBy("uid"))  # at most one row per month of a user
    months = user_months.withColumn("is_first", F.col("month") == first).groupBy("cohort", "month").agg(
        F.count_if("is_first").alias("upgraded_users"), F.sum("amount").alias("amount"))

    cohorts = anchors.groupBy(month_of("anchor").alias("cohort")).agg(F.count("*").alias("cohort_users")).where(
        F.col("cohort") <= F.lit(last_month))
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort", F.lit(last_month), F.expr("INTERVAL 1 MONTH"))))
    cells = grid.join(months, ["cohort", "month"], "left").fillna({"upgraded_users": 0}).withColumn(
        "amount", F.coalesce("amount", F.lit(0).cast("decimal(18,2)")))
    so_far = W.partitionBy("cohort").orderBy("month").rowsBetween(W.unboundedPreceding, W.currentRow)
    users = F.sum("upgraded_users").over(so_far)
    return cells.select(
        "cohort", "month", "cohort_users", "upgraded_users", F.col("amount").cast("double").alias("revenue"),
        users.alias("cum_users"), F.sum("amount").over(so_far).cast("double").alias("cum_revenue"),
        div_or_null(users, "cohort_users").alias("cum_rate"))


def lead_in_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    return lead_in_cohorts(Tables(spark, root).order_lines)


# Reference SQL (DuckDB).
LEAD_IN_COHORTS_SQL = """
WITH l AS (
  SELECT DISTINCT line_id, trim(user_id) AS uid, paid_time, category_l1, list_price, line_amount,
         coalesce(strategy_type = 'reservoir', false)
           OR (list_price >= 198 AND list_price < 199 AND year(paid_time) = 2025) AS lead_in
  FROM order_lines
  WHERE is_test_user = 0 AND trim(user_id) <> '' AND channel_attr IN ('app', 'telesales') AND paid_time IS NOT NULL),
a AS (SELECT uid, min(paid_time) AS anchor, date_trunc('month', min(paid_time)) AS cohort FROM l WHERE lead_in GROUP BY 1),
u AS (
  SELECT uid, cohort, date_trunc('month', paid_time) AS month, line_amount FROM l JOIN a USING (uid)
  WHERE NOT lead_in AND list_price >= 39 AND category_l1 IN ('bundle', 'family_pack') AND paid_time >= anchor),
f AS (SELECT cohort, month, count(*) AS users FROM (SELECT uid, cohort, min(month) AS month FROM u GROUP BY 1, 2) GROUP BY 1, 2),
c AS (
  SELECT cohort, count(*) AS cohort_users,
         unnest(range(cohort, TIMESTAMP '2026-08-02', INTERVAL 1 MONTH)) AS month FROM a GROUP BY 1),
g AS (
  SELECT c.*, coalesce(f.users, 0) AS users,
         coalesce((SELECT sum(line_amount) FROM u WHERE u.cohort = c.cohort AND u.month = c.month), 0) AS revenue
  FROM c LEFT JOIN f USING (cohort, month))
SELECT CAST(cohort AS DATE), CAST(month AS DATE), cohort_users, users, revenue,
       sum(users) OVER w, sum(revenue) OVER w, sum(users) OVER w / cohort_users
FROM g WINDOW w AS (PARTITION BY cohort ORDER BY month)
"""
