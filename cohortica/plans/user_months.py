"""The monthly user table behind reports and funnels: everything about a user's month in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.functions.dates import month_of
from cohortica.functions.ids import clean_id
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.plans.funnels import paid_crm, valid_adds
from cohortica.plans.growth import activity_rows, counted_behavior, user_months
from cohortica.sources.order_lines import run_folder
from cohortica.sources.tables import Tables

COUNTS = ("active_days", "learn_days", "orders", "sales_orders", "contact_adds", "leads", "calls", "connected_calls")
AMOUNTS = ("paid_amount", "revenue", "sales_amount")


def user_month_table(t: Tables) -> DataFrame:
    """One row per user and month with activity: labels, and counts and amounts from seven tables.

    Each table is reduced to one row per user and month before the tables meet in a single aggregate, so no table's
    rows multiply another's, and each column adds up to its own table's total over active users' months.
    """

    def money(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(18,2)"))

    def by_time(df: DataFrame, time: str, **measures: Column) -> DataFrame:
        return df.groupBy("uid", month_of(time).alias("month")).agg(*[m.alias(name) for name, m in measures.items()])

    activity = user_months(t.activity_day).withColumnRenamed("amt", "paid_amount")
    days = activity_rows(t.activity_day).groupBy("uid", "month").agg(F.count_distinct("day").alias("active_days"))
    learned = counted_behavior(t.behavior_day, students_only=True).where("is_learn_active = 1").groupBy(
        "uid", "month").agg(F.count_distinct("day").alias("learn_days"))
    lines = distinct_lines(valid_lines(t.order_lines.where("paid_time IS NOT NULL")).select(
        "line_id", "uid", "order_id", "paid_time", "line_amount"))
    leads = t.leads.select(clean_id("user_id").alias("uid"), "lead_id", "created_at")
    calls = t.calls.select(clean_id("user_id").alias("uid"), "action_id", "call_created_at", "is_connect")
    facts = [
        activity.withColumn("_active", F.lit(True)), days, learned,
        by_time(lines, "paid_time", orders=F.count_distinct("order_id"), revenue=money("line_amount")),
        by_time(paid_crm(t.crm_orders).distinct(), "pay_time", sales_orders=F.count("*"), sales_amount=money("amount")),
        by_time(valid_adds(t.contact_log.distinct()), "created_at", contact_adds=F.count("*")),
        by_time(leads, "created_at", leads=F.count_distinct("lead_id")),
        by_time(calls, "call_created_at", calls=F.count_distinct("action_id"),
                connected_calls=F.count_distinct(F.when(F.col("is_connect") == 1, F.col("action_id")))),
    ]
    # A value stands in one row of its user and month, so any aggregate that passes over nulls brings it along.
    columns = ["grade_name", "pay_status", *COUNTS, *AMOUNTS, "_active"]
    months = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).groupBy("uid", "month").agg(
        *[F.max(c).alias(c) for c in columns]).where("_active")
    whole = {c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS} | {
        c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in AMOUNTS}
    order = ["active_days", "paid_amount", "learn_days", "orders", "revenue", "sales_orders", "sales_amount",
             "contact_adds", "leads", "calls", "connected_calls"]
    return months.select(F.col("uid").alias("user_id"), "month", "grade_name", "pay_status", *[whole[c] for c in order])


def save_by_month(table: DataFrame, path: str) -> DataFrame:
    """Write the table partitioned by month, a month's rows in few files, and return it as read back."""
    table.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path).select(*table.columns)


def user_month_job(spark: SparkSession, root: str) -> DataFrame:
    return save_by_month(user_month_table(Tables(spark, root)), f"{run_folder(spark, 'user_month')}/table")


# Reference SQL (DuckDB): every table is joined to the active user-months on its own.
USER_MONTH_SQL = """
WITH a AS (SELECT DISTINCT * REPLACE (trim(user_id) AS user_id), user_id AS raw,
                  CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month
           FROM activity_day WHERE trim(user_id) <> ''),
um AS (
  SELECT user_id, month, count(DISTINCT day) AS active_days, sum(CAST(paid_amount AS DECIMAL(18,2))) AS paid_amount,
         first(grade_name ORDER BY day, channel_attr NULLS LAST, grade_name NULLS LAST, pay_status_month NULLS LAST) AS grade_name,
         first(pay_status_month ORDER BY day, channel_attr NULLS LAST, grade_name NULLS LAST, pay_status_month NULLS LAST) AS pay_status
  FROM a GROUP BY 1, 2),
b AS (
  SELECT trim(user_id) AS user_id, date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS month,
         count(DISTINCT day) AS learn_days
  FROM behavior_day
  WHERE app_product = 'main_app' AND client_os IN ('android', 'ios', 'harmony') AND user_kind = 'consumer'
    AND is_test_user = 0 AND role = 'student' AND is_learn_active = 1 GROUP BY 1, 2),
o AS (
  SELECT user_id, month, count(DISTINCT order_id) AS orders, sum(line_amount) AS revenue
  FROM (SELECT DISTINCT trim(user_id) AS user_id, date_trunc('month', paid_time) AS month, line_id, order_id, line_amount
        FROM order_lines WHERE is_test_user = 0 AND list_price >= 39 AND channel_attr IN ('app', 'telesales')) GROUP BY 1, 2),
c AS (
  SELECT trim(user_id) AS user_id, date_trunc('month', pay_time) AS month, count(*) AS sales_orders, sum(amount) AS sales_amount
  FROM crm_orders WHERE status = 'paid' AND NOT is_test GROUP BY 1, 2),
m AS (
  SELECT trim(user_id) AS user_id, date_trunc('month', created_at) AS month, count(*) AS contact_adds
  FROM (SELECT DISTINCT * FROM contact_log)
  WHERE change_type = 'add' AND source = 1 AND length(trim(user_id)) = 24
    AND trim(user_id) <> '000000000000000000000001' GROUP BY 1, 2),
l AS (SELECT trim(user_id) AS user_id, date_trunc('month', created_at) AS month, count(*) AS leads FROM leads GROUP BY 1, 2),
k AS (
  SELECT trim(user_id) AS user_id, date_trunc('month', call_created_at) AS month, count(DISTINCT action_id) AS calls,
         count(DISTINCT action_id) FILTER (WHERE is_connect = 1) AS connected_calls FROM calls GROUP BY 1, 2)
SELECT user_id, month, grade_name, pay_status, active_days, CAST(paid_amount AS DOUBLE), coalesce(learn_days, 0),
       coalesce(orders, 0), coalesce(revenue, 0), coalesce(sales_orders, 0), coalesce(sales_amount, 0),
       coalesce(contact_adds, 0), coalesce(leads, 0), coalesce(calls, 0), coalesce(connected_calls, 0)
FROM um LEFT JOIN b USING (user_id, month) LEFT JOIN o USING (user_id, month) LEFT JOIN c USING (user_id, month)
LEFT JOIN m USING (user_id, month) LEFT JOIN l USING (user_id, month) LEFT JOIN k USING (user_id, month)
"""
