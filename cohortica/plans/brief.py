"""The monthly business brief: a month up to a day beside the same days last year and last month."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import Window
from cohortica.functions.dates import month_of
from cohortica.functions.ratios import div_or_null, money_sum
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.operators.periods import period_predicate
from cohortica.plans.growth import is_old_unpaid, registration_cohorts, user_months
from cohortica.sources.tables import Tables

BRIEF_DAY = dt.date(2026, 8, 26)

# Counts and amounts; 0 where a month has no data.
COUNTED = ("active_users", "active_payers", "active_amount", "order_payers", "order_revenue", "new_users", "new_payers",
           "new_amount", "old_unpaid_users", "other_users", "plan_payers", "plan_amount", "all_amount")
# Ratios of them.
RATIOS = {
    "conversion": ("active_payers", "active_users"), "aov": ("active_amount", "active_payers"),
    "arpu": ("active_amount", "active_users"), "new_pay_rate": ("new_payers", "new_users"),
    "new_ltv": ("new_amount", "new_users"), "new_aov": ("new_amount", "new_payers"),
    "plan_conversion": ("plan_payers", "active_users"), "plan_arpu": ("plan_amount", "active_users"),
    "plan_aov": ("plan_amount", "plan_payers"), "plan_share": ("plan_amount", "all_amount"),
}
METRICS = (*(m for m in COUNTED if m != "all_amount"), *RATIOS)


def month_to_date(as_of: dt.date, months_back: int) -> Window:
    """The first days of an earlier month, up to the day of ``as_of`` or the month's last one."""
    year, month = divmod(as_of.year * 12 + as_of.month - 1 - months_back, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return Window(dt.date(year, month + 1, 1), dt.date(year, month + 1, min(as_of.day, last)))


def monthly_brief(activity: DataFrame, lines: DataFrame, regs: DataFrame, as_of: dt.date) -> DataFrame:
    """Activity, revenue, new users, user structure and plan products, one row per metric.

    Each window lies within its own month, so all three are computed together, by month.
    """
    windows = [("value", month_to_date(as_of, 0)), ("last_year", month_to_date(as_of, 12)),
               ("previous", month_to_date(as_of, 1))]
    users = user_months(activity.where(period_predicate("day", windows, kind="day")), ("plan_amount", "nonplan_amount"))
    active = users.groupBy("month").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("amt") > 0).alias("active_payers"),
        F.sum("amt").alias("active_amount"), F.count_if(is_old_unpaid()).alias("old_unpaid_users"),
        F.count_if(~is_old_unpaid()).alias("other_users"), F.count_if(F.col("plan_amount") > 0).alias("plan_payers"),
        (F.coalesce(F.sum("plan_amount"), F.lit(0)) + F.coalesce(F.sum("nonplan_amount"), F.lit(0))).alias("all_amount"),
        F.sum("plan_amount").alias("plan_amount"))
    sold = lines.select("line_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
                        "is_test_user").where(period_predicate("paid_time", windows))
    orders = distinct_lines(valid_lines(sold)).groupBy(month_of("paid_time").alias("month")).agg(
        F.count_distinct("uid").alias("order_payers"), money_sum("line_amount").alias("order_revenue"))
    new = registration_cohorts(regs, lines, windows=windows).groupBy("month").agg(
        F.sum("registrations").alias("new_users"), F.sum("payers").alias("new_payers"),
        money_sum("pay_amount").alias("new_amount"))
    spark = activity.sparkSession
    out = spark.createDataFrame([(name, w.start) for name, w in windows], "part string, month date")
    for part in (active, orders, new):
        out = out.join(part, "month", "left")
    out = out.select("part", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in COUNTED])
    out = out.withColumns({name: div_or_null(*parts) for name, parts in RATIOS.items()})
    cells = out.unpivot("part", list(METRICS), "metric", "v").groupBy("metric").agg(
        *[F.max(F.when(F.col("part") == name, F.col("v"))).alias(name) for name, _ in windows])
    return cells.select("metric", "value", "last_year", "previous",
                        (div_or_null("value", "last_year") - 1).alias("yoy_change"),
                        (div_or_null("value", "previous") - 1).alias("mom_change"))


def monthly_brief_job(spark: SparkSession, root: str) -> DataFrame:
    """The brief of August 2026 up to the 26th."""
    t = Tables(spark, root)
    return monthly_brief(t.activity_day, t.order_lines, t.registrations, BRIEF_DAY)


# Reference SQL (DuckDB) for the brief of 26 August 2026.
MONTHLY_BRIEF_SQL = """
WITH w AS (SELECT * FROM (VALUES ('value', DATE '2026-08-01', DATE '2026-08-27'), ('last_year', DATE '2025-08-01', DATE '2025-08-27'),
                                 ('previous', DATE '2026-07-01', DATE '2026-07-27')) AS t(part, a, b)),
r AS (SELECT w.part, trim(user_id) AS uid, x.*
      FROM (SELECT DISTINCT * FROM activity_day WHERE trim(user_id) <> '') x
      JOIN w ON strptime(CAST(day AS VARCHAR), '%Y%m%d') >= a AND strptime(CAST(day AS VARCHAR), '%Y%m%d') < b),
f AS (SELECT *, row_number() OVER (PARTITION BY part, uid ORDER BY day, channel_attr NULLS LAST, grade_name NULLS LAST,
                                   pay_status_month NULLS LAST) AS rn FROM r),
u AS (SELECT part, uid, sum(paid_amount) AS amt, sum(plan_amount) AS plan, sum(nonplan_amount) AS other,
             coalesce(bool_or(rn = 1 AND lower(trim(pay_status_month)) LIKE 'old\\_unpaid%' ESCAPE '\\'), false) AS old
      FROM f GROUP BY 1, 2),
act AS (SELECT part, count(*) AS active_users, count(*) FILTER (WHERE amt > 0.001) AS active_payers, sum(amt) AS active_amount,
               count(*) FILTER (WHERE old) AS old_unpaid_users, count(*) FILTER (WHERE NOT old) AS other_users,
               count(*) FILTER (WHERE plan > 0.001) AS plan_payers, sum(plan) AS plan_amount, sum(plan) + sum(other) AS both_amount
        FROM u GROUP BY 1),
ord AS (SELECT part, count(DISTINCT trim(user_id)) AS order_payers, sum(line_amount) AS order_revenue
        FROM (SELECT DISTINCT * FROM order_lines) JOIN w ON paid_time >= a AND paid_time < b
        WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39 AND channel_attr IN ('app', 'telesales')
        GROUP BY 1),
reg AS (SELECT trim(user_id) AS uid, min(regist_time) AS since FROM registrations
        WHERE platform IN ('android', 'ios', 'harmony') AND user_sk > 0 AND trim(user_id) <> '' GROUP BY 1),
rw AS (SELECT part, a, b, uid FROM reg JOIN w ON since >= a AND since < b),
pay AS (SELECT part, uid, sum(received_amount) AS amt
        FROM rw JOIN (SELECT DISTINCT * FROM order_lines) l ON trim(l.user_id) = uid AND paid_time >= a AND paid_time < b
        WHERE status IN ('paid', 'refunded') AND is_test_user = 0 GROUP BY 1, 2),
nu AS (SELECT rw.part, count(*) AS new_users, count(pay.uid) AS new_payers, coalesce(sum(pay.amt), 0) AS new_amount
       FROM rw LEFT JOIN pay ON pay.part = rw.part AND pay.uid = rw.uid GROUP BY 1),
c AS (SELECT w.part, coalesce(active_users, 0) AS active_users, coalesce(active_payers, 0) AS active_payers,
             coalesce(active_amount, 0) AS active_amount, coalesce(order_payers, 0) AS order_payers,
             coalesce(order_revenue, 0) AS order_revenue, coalesce(new_users, 0) AS new_users,
             coalesce(new_payers, 0) AS new_payers, coalesce(new_amount, 0) AS new_amount,
             coalesce(old_unpaid_users, 0) AS old_unpaid_users, coalesce(other_users, 0) AS other_users,
             coalesce(plan_payers, 0) AS plan_payers, coalesce(plan_amount, 0) AS plan_amount, both_amount
      FROM w LEFT JOIN act USING (part) LEFT JOIN ord USING (part) LEFT JOIN nu USING (part)),
m AS (
  SELECT part, unnest(map_entries(MAP {
    'active_users': active_users, 'active_payers': active_payers, 'active_amount': active_amount,
    'order_payers': order_payers, 'order_revenue': order_revenue, 'new_users': new_users, 'new_payers': new_payers,
    'new_amount': new_amount, 'old_unpaid_users': old_unpaid_users, 'other_users': other_users,
    'plan_payers': plan_payers, 'plan_amount': plan_amount,
    'conversion': active_payers / nullif(active_users, 0), 'aov': active_amount / nullif(active_payers, 0),
    'arpu': active_amount / nullif(active_users, 0), 'new_pay_rate': new_payers / nullif(new_users, 0),
    'new_ltv': new_amount / nullif(new_users, 0), 'new_aov': new_amount / nullif(new_payers, 0),
    'plan_conversion': plan_payers / nullif(active_users, 0), 'plan_arpu': plan_amount / nullif(active_users, 0),
    'plan_aov': plan_amount / nullif(plan_payers, 0), 'plan_share': plan_amount / nullif(both_amount, 0)})) AS e
  FROM c),
p AS (SELECT e.key AS metric, max(e.value) FILTER (WHERE part = 'value') AS v,
             max(e.value) FILTER (WHERE part = 'last_year') AS y, max(e.value) FILTER (WHERE part = 'previous') AS q
      FROM m GROUP BY 1)
SELECT metric, v, y, q, v / nullif(y, 0) - 1, v / nullif(q, 0) - 1 FROM p
"""
