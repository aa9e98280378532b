"""Per-line and per-user labels: product tags, priority labels, last earlier order and strategy tag."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, Window
from cohortica.functions.dates import day_in_window
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import (
    high_value_child,
    layer_of,
    layer_rank,
    product_tag_array,
    rank_layer,
    rank_stage,
    stage_of,
    stage_rank,
)
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.sources.tables import Tables


def product_tags(lines: DataFrame) -> DataFrame:
    """One row per line and overlapping product tag it carries; tags are never summed together."""
    df = distinct_lines(lines.select("line_id", "category_l1", "category_l2", "list_price", "line_amount"))
    return df.select("line_id", F.explode(product_tag_array()).alias("tag"), "line_amount")


def product_tags_job(spark: SparkSession, root: str) -> DataFrame:
    return product_tags(Tables(spark, root).order_lines)


def user_priority_labels(activity: DataFrame, window: Window, layer_col: str = "pay_status_day") -> DataFrame:
    """One stage (youngest known wins) and one layer (by priority) per user, resolved separately."""
    rows = (
        activity.select("day", "user_id", "grade_name", layer_col).where(day_in_window("day", window))
        .withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull())
    )
    return (
        rows.groupBy("uid")
        .agg(F.min(stage_rank(stage_of("grade_name"))).alias("s"), F.min(layer_rank(layer_of(layer_col))).alias("l"))
        .select(F.col("uid").alias("user_id"), rank_stage("s").alias("stage"), rank_layer("l").alias("layer"))
    )


def user_priority_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return user_priority_labels(Tables(spark, root).activity_day, SUMMER_2026.current)


def last_order_before(lines: DataFrame, cutoff: dt.datetime, users: DataFrame | None = None) -> DataFrame:
    """Each user's latest valid order strictly before ``cutoff`` (ties: greatest order id).

    Lines collapse to orders first: earliest line time, app when any line is
    app, youngest stage among the lines. Pass ``users`` (a ``uid`` column) to
    restrict the unbounded history to a pool before aggregating.
    """
    df = lines.select("order_id", "user_id", "channel_attr", "paid_time", "list_price", "is_test_user",
                      "grade_name").where(F.col("paid_time") < F.lit(cutoff))
    # Copies of a line change neither the least nor the greatest of its order, so they may stay.
    df = valid_lines(df).select("uid", "order_id", "paid_time", "channel", stage_rank(stage_of("grade_name")).alias("s"))
    if users is not None:
        df = df.join(users.select("uid").distinct(), "uid", "left_semi")
    orders = df.groupBy("uid", "order_id").agg(
        F.min("paid_time").alias("order_time"),
        F.max((F.col("channel") == "app").cast("int")).alias("any_app"),
        F.min("s").alias("s"),
    )
    latest = orders.groupBy("uid").agg(
        F.max_by(F.struct("order_id", "order_time", "any_app", "s"), F.struct("order_time", "order_id")).alias("o")
    )
    return latest.select(
        F.col("uid").alias("user_id"), "o.order_id", "o.order_time",
        F.when(F.col("o.any_app") == 1, "app").otherwise("sales").alias("channel"),
        rank_stage("o.s").alias("stage"),
    )


def last_order_before_job(spark: SparkSession, root: str) -> DataFrame:
    return last_order_before(Tables(spark, root).order_lines, dt.datetime(2026, 7, 1))


def best_strategy_tag(activity: DataFrame, month: dt.date) -> DataFrame:
    """One strategy tag per user active in a month: the greatest known tag, else null."""
    first = month.replace(day=1)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    w = Window(first, nxt - dt.timedelta(days=1))
    rows = (
        activity.select("day", "user_id", "strategy_tag_month").where(day_in_window("day", w))
        .withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull())
    )
    known = F.when(F.trim("strategy_tag_month") != "", F.col("strategy_tag_month"))
    out = rows.groupBy("uid").agg(F.max(known).alias("tag"))
    return out.select(F.col("uid").alias("user_id"), "tag",
                      high_value_child("tag", first.year).alias("high_value_child"))


def best_strategy_tag_job(spark: SparkSession, root: str) -> DataFrame:
    return best_strategy_tag(Tables(spark, root).activity_day, dt.date(2026, 7, 1))


_STAGE_SQL = """CASE WHEN lower(trim({g})) IN ('grade 1', 'grade 2', 'grade 3') THEN 1
     WHEN lower(trim({g})) IN ('grade 4', 'grade 5', 'grade 6') THEN 2
     WHEN lower(trim({g})) IN ('grade 7', 'grade 8', 'grade 9') THEN 3
     WHEN lower(trim({g})) IN ('grade 10', 'grade 11', 'grade 12') THEN 4 ELSE 5 END"""
_STAGE_NAME = """CASE {r} WHEN 1 THEN 'lower_primary' WHEN 2 THEN 'upper_primary' WHEN 3 THEN 'middle'
     WHEN 4 THEN 'high' ELSE 'unknown' END"""

# Reference SQL: product tags per line.
PRODUCT_TAGS_SQL = """
WITH l AS (SELECT DISTINCT line_id, category_l1, category_l2, list_price, line_amount FROM order_lines),
t AS (
  SELECT line_id, 'bundle' AS tag, line_amount FROM l WHERE category_l1 = 'bundle'
  UNION ALL SELECT line_id, 'retail', line_amount FROM l WHERE category_l1 = 'retail'
  UNION ALL SELECT line_id, 'family', line_amount FROM l WHERE category_l1 = 'family_pack'
  UNION ALL SELECT line_id, 'early_series', line_amount FROM l WHERE category_l2 LIKE '%/early_series'
  UNION ALL SELECT line_id, 'p198', line_amount FROM l WHERE list_price >= 198 AND list_price < 199
  UNION ALL SELECT line_id, 'p498', line_amount FROM l WHERE list_price >= 498 AND list_price < 499
  UNION ALL SELECT line_id, 'p1000_plus', line_amount FROM l WHERE list_price >= 1000
)
SELECT * FROM t
"""

# Reference SQL: priority labels over the summer 2026 campaign.
USER_PRIORITY_LABELS_SQL = """
WITH r AS (
  SELECT trim(user_id) AS uid, """ + _STAGE_SQL.format(g="grade_name") + """ AS s,
         CASE WHEN pay_status_day = 'high_value' THEN 1
              WHEN pay_status_day IN ('new', 'new_user') THEN 2
              WHEN pay_status_day IN ('old_unpaid', 'old_unpaid_user') THEN 3
              WHEN pay_status_day IN ('renewal', 'renewal_user') THEN 4 ELSE 5 END AS l
  FROM activity_day WHERE trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260831
),
u AS (SELECT uid, min(s) AS s, min(l) AS l FROM r GROUP BY 1)
SELECT uid AS user_id, """ + _STAGE_NAME.format(r="s") + """ AS stage,
       CASE l WHEN 1 THEN 'high_value' WHEN 2 THEN 'new' WHEN 3 THEN 'old_unpaid' WHEN 4 THEN 'renewal'
              ELSE 'unmapped' END AS layer
FROM u
"""

# Reference SQL: the last valid order before 1 July 2026.
LAST_ORDER_BEFORE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
v AS (
  SELECT trim(user_id) AS uid, order_id, paid_time, channel_attr, """ + _STAGE_SQL.format(g="grade_name") + """ AS s
  FROM l WHERE trim(user_id) <> '' AND is_test_user = 0 AND list_price >= 39 AND channel_attr IN ('app', 'telesales')
    AND paid_time < TIMESTAMP '2026-07-01'
),
o AS (
  SELECT uid, order_id, min(paid_time) AS order_time, bool_or(channel_attr = 'app') AS any_app, min(s) AS s
  FROM v GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY order_time DESC, order_id DESC) AS rn FROM o)
SELECT uid AS user_id, order_id, order_time, CASE WHEN any_app THEN 'app' ELSE 'sales' END AS channel,
       """ + _STAGE_NAME.format(r="s") + """ AS stage
FROM r WHERE rn = 1
"""

# Reference SQL: the July 2026 strategy tag per user.
BEST_STRATEGY_TAG_SQL = """
WITH r AS (
  SELECT trim(user_id) AS uid, strategy_tag_month AS t FROM activity_day
  WHERE trim(user_id) <> '' AND day BETWEEN 20260701 AND 20260731
),
u AS (SELECT uid, max(t) FILTER (WHERE trim(t) <> '') AS tag FROM r GROUP BY 1)
SELECT uid AS user_id, tag,
       CASE tag WHEN 'graduating_2026' THEN 'graduating' WHEN 'legacy_member_renewable' THEN 'legacy_renewable'
                WHEN 'legacy_member_nonrenewable' THEN 'legacy_nonrenewable' WHEN 'other_bundle' THEN 'other_bundle'
       END AS high_value_child
FROM u
"""
