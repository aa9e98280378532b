"""Order totals against their lines, and the orders of a campaign by sales department.

Both jobs first reduce order lines to one row per order, so an amount that every line of an order repeats counts
once, and an order counts in one month or department only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, Window
from cohortica.functions.labels import is_bundle
from cohortica.functions.ratios import div_or_null, money_sum
from cohortica.operators.filters import distinct_lines
from cohortica.operators.trees import ancestors
from cohortica.plans.kpi import window_valid_lines
from cohortica.session import ensure_checkpoint_dir
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"


def order_totals(lines: DataFrame) -> DataFrame:
    """Per paid order of a real user: its own amount once, the sum of its lines, its month and what is wrong with it."""
    paid = distinct_lines(lines.where((F.col("is_test_user") == 0) & F.col("paid_time").isNotNull()).select(
        "line_id", "order_id", "paid_time", F.col("order_amount").cast(DEC).alias("order_amount"),
        F.col("line_amount").cast(DEC).alias("line_amount")))
    orders = paid.groupBy("order_id").agg(
        F.trunc(F.to_date(F.min("paid_time")), "month").alias("month"), F.max("order_amount").alias("order_amount"),
        F.sum("line_amount").alias("line_amount"), (F.min("order_amount") < F.max("order_amount")).alias("conflicting"))
    return orders.withColumn("mismatched", F.abs(F.col("order_amount") - F.col("line_amount")) > 0.01)


def reconcile_orders(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Totals per month, and the orders that disagree with their lines or carry several amounts.

    The second table is written to ``folder``/disagreeing, for whoever has to correct the orders.
    """
    spark = lines.sparkSession
    order_totals(lines).write.parquet(f"{folder}/orders")
    orders = spark.read.parquet(f"{folder}/orders")
    orders.where("mismatched OR conflicting").write.parquet(f"{folder}/disagreeing")
    months = orders.groupBy("month").agg(
        F.count("*").alias("orders"), F.sum("order_amount").alias("order_amount"),
        F.sum("line_amount").alias("line_amount"), F.count_if("mismatched").alias("mismatched_orders"),
        F.count_if("conflicting").alias("conflicting_orders"))
    return months.select(
        "month", "orders", F.col("order_amount").cast("double"), F.col("line_amount").cast("double"),
        (F.col("order_amount") - F.col("line_amount")).cast("double").alias("difference"), "mismatched_orders",
        "conflicting_orders"), spark.read.parquet(f"{folder}/disagreeing")


def order_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Order totals against line totals per month; the orders that disagree go to a table of this run."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/order_reconciliation/{uuid.uuid4().hex}"
    months, _ = reconcile_orders(Tables(spark, root).order_lines, folder)
    return months


def department_of_units(org: DataFrame) -> DataFrame:
    """``team_id``, ``department_id`` and ``department`` for every unit at or below a department, however deep.

    Of departments within departments the nearest counts. Units that lie in a loop are an error.
    """
    above = ancestors(org, "unit_id", "parent_id")
    loop = [r.node for r in above.where("node = ancestor").orderBy("node").limit(5).collect()]
    if loop:
        raise ValueError(f"organisation units that are their own parents: {loop}")
    departments = org.where(F.col("level") == "department").select(
        F.col("unit_id").alias("department_id"), F.trim("name").alias("department"))
    itself = departments.select(F.col("department_id").alias("node"), F.col("department_id").alias("ancestor"),
                                F.lit(0).alias("steps"))
    nearest = above.union(itself).join(departments, F.col("ancestor") == F.col("department_id")).groupBy("node").agg(
        F.min(F.struct("steps", "department_id", "department")).alias("nearest"))
    return nearest.select(F.col("node").alias("team_id"), "nearest.department_id", "nearest.department")


def department_mix(lines: DataFrame, order_teams: DataFrame, org: DataFrame, window: Window) -> DataFrame:
    """Family-pack and extended early-series shares of a window's valid orders per sales department.

    Orders without a credited team, or with one outside any department, count under a null department.
    """
    early = F.col("category_l2").endswith("/early_series")
    kinds = {"bundle": is_bundle(), "family": F.col("category_l1") == "family_pack", "early": early,
             "extended": F.col("category_l3").endswith("/early_series/multi")}
    amounts = {"revenue": F.col("line_amount"), "family_revenue": F.when(kinds["family"], F.col("line_amount")),
               "early_revenue": F.when(early, F.col("line_amount"))}
    orders = window_valid_lines(lines, window, ["category_l1", "category_l2", "category_l3"]).groupBy("order_id").agg(
        *[F.max(F.coalesce(test, F.lit(False))).alias(f"is_{kind}") for kind, test in kinds.items()],
        *[F.sum(amount.cast(DEC)).alias(name) for name, amount in amounts.items()])
    placed = orders.join(order_teams, "order_id", "left").join(department_of_units(org), "team_id", "left")
    return placed.groupBy("department_id", "department").agg(
        F.count("*").alias("orders"), *[F.count_if(f"is_{kind}").alias(f"{kind}_orders") for kind in kinds],
        *[F.coalesce(money_sum(name), F.lit(0.0)).alias(name) for name in amounts],
    ).select(
        "department_id", "department", "orders", "bundle_orders", "family_orders", "early_orders", "extended_orders",
        div_or_null("family_orders", "bundle_orders").alias("family_share"),
        div_or_null("extended_orders", "early_orders").alias("extended_share"), *amounts)


def department_mix_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return department_mix(t.order_lines, t.order_teams, t.org_units, SUMMER_2026.current)


# Reference SQL (DuckDB): order totals against line totals per month.
ORDER_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines WHERE is_test_user = 0 AND paid_time IS NOT NULL),
o AS (SELECT order_id, CAST(date_trunc('month', min(paid_time)) AS DATE) AS month,
             CAST(max(order_amount) AS DECIMAL(18,2)) AS total, sum(CAST(line_amount AS DECIMAL(18,2))) AS lines,
             count(DISTINCT order_amount) AS amounts
      FROM l GROUP BY order_id)
SELECT month, count(*), CAST(sum(total) AS DOUBLE), CAST(sum(lines) AS DOUBLE), CAST(sum(total) - sum(lines) AS DOUBLE),
       count(*) FILTER (WHERE abs(total - lines) > 0.01), count(*) FILTER (WHERE amounts > 1)
FROM o GROUP BY month
"""

# Reference SQL (DuckDB): family and early-series shares of the summer 2026 campaign per department.
DEPARTMENT_MIX_SQL = """
WITH RECURSIVE up AS (
  SELECT unit_id AS team_id, unit_id, parent_id, level, name FROM org_units
  UNION ALL
  SELECT up.team_id, o.unit_id, o.parent_id, o.level, o.name FROM up JOIN org_units o ON o.unit_id = up.parent_id),
dep AS (SELECT team_id, unit_id AS department_id, trim(name) AS department FROM up WHERE level = 'department'),
v AS (
  SELECT l.*, dep.department_id, dep.department
  FROM (SELECT DISTINCT * FROM order_lines) l
  LEFT JOIN order_teams t ON t.order_id = l.order_id LEFT JOIN dep ON dep.team_id = t.team_id
  WHERE paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
    AND nullif(trim(user_id), '') IS NOT NULL AND is_test_user = 0 AND list_price >= 39
    AND channel_attr IN ('app', 'telesales')),
g AS (
  SELECT department_id, department, count(DISTINCT order_id) AS orders,
         count(DISTINCT order_id) FILTER (WHERE category_l1 IN ('bundle', 'family_pack')) AS b,
         count(DISTINCT order_id) FILTER (WHERE category_l1 = 'family_pack') AS f,
         count(DISTINCT order_id) FILTER (WHERE category_l2 LIKE '%/early\\_series' ESCAPE '\\') AS e,
         count(DISTINCT order_id) FILTER (WHERE category_l3 LIKE '%/early\\_series/multi' ESCAPE '\\') AS x,
         sum(CAST(line_amount AS DECIMAL(18,2))) AS r,
         sum(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE category_l1 = 'family_pack') AS fr,
         sum(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE category_l2 LIKE '%/early\\_series' ESCAPE '\\') AS er
  FROM v GROUP BY 1, 2)
SELECT department_id, department, orders, b, f, e, x, CASE WHEN b > 0 THEN f / b END, CASE WHEN e > 0 THEN x / e END,
       CAST(r AS DOUBLE), coalesce(CAST(fr AS DOUBLE), 0), coalesce(CAST(er AS DOUBLE), 0)
FROM g
"""
