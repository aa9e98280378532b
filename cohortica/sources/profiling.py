"""Source profiling and key checks: counts, value domains, repeated keys and freshness."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.functions.dates import day_int_to_date
from cohortica.functions.ids import clean_id
from cohortica.sources.tables import Tables

# Event-time column of each raw user table (``day`` keys are read as midnight).
EVENT_TIME = {
    "order_lines": "paid_time",
    "activity_day": "day",
    "behavior_day": "day",
    "registrations": "regist_time",
    "crm_orders": "pay_time",
    "calls": "call_created_at",
    "leads": "created_at",
    "contact_log": "created_at",
    "service_intervals": "start_time",
}


def event_ts(df: DataFrame, col: str):
    if col == "day":
        return F.to_timestamp_ntz(day_int_to_date("day").cast("string"))
    return F.col(col).cast("timestamp_ntz")


def profile_source(df: DataFrame, name: str, time_col: str) -> DataFrame:
    """Rows, distinct users, rows without a user, earliest and latest event time of one table."""
    uid = clean_id("user_id")
    ts = event_ts(df, time_col)
    return df.select(uid.alias("uid"), ts.alias("ts")).agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("rows"),
        F.count_distinct("uid").alias("users"),
        F.count_if(F.col("uid").isNull()).alias("missing_users"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
    )


def profile_sources(tables: Tables, event_time: dict[str, str] = EVENT_TIME) -> DataFrame:
    parts = [profile_source(tables[name], name, col) for name, col in event_time.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_sources_job(spark: SparkSession, root: str) -> DataFrame:
    return profile_sources(Tables(spark, root))


LABEL_COLUMNS = ["status", "channel_attr", "category_l1", "subject", "strategy_type", "grade_name", "pay_status",
                 "strategy_tag"]


def enumerate_values(lines: DataFrame, columns: list[str] = LABEL_COLUMNS, array_col: str = "team_names") -> DataFrame:
    """Distinct values with row counts for label columns and the elements of one array column."""
    scalar = (
        lines.select(*columns)
        .unpivot([], columns, "column_name", "value")
        .groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    )
    elems = (
        lines.select(F.explode(F.array_distinct(array_col)).alias("value"))
        .groupBy("value").agg(F.count("*").alias("rows"))
        .select(F.lit(array_col).alias("column_name"), "value", "rows")
    )
    return scalar.unionByName(elems)


def enumerate_values_job(spark: SparkSession, root: str) -> DataFrame:
    return enumerate_values(Tables(spark, root).order_lines)


def key_check(df: DataFrame, key: str) -> DataFrame:
    """Keys seen more than once: 'duplicate' (warning) when all copies are equal, else 'conflict' (failed).

    Only repeated keys are compared in full, after a narrow count on the key.
    """
    repeated = df.groupBy(key).agg(F.count("*").alias("copies")).where(F.col("copies") > 1)
    rows = df.join(repeated.select(key), key, "left_semi")
    body = F.struct(*df.columns)
    kinds = rows.groupBy(key).agg(F.count_distinct(body).alias("variants"))
    return (
        repeated.join(kinds, key)
        .withColumn("kind", F.when(F.col("variants") == 1, "duplicate").otherwise("conflict"))
        .withColumn("status", F.when(F.col("kind") == "duplicate", "warning").otherwise("failed"))
        .select(key, "copies", "kind", "status")
    )


def line_key_check_job(spark: SparkSession, root: str) -> DataFrame:
    return key_check(Tables(spark, root).order_lines, "line_id")


FRESHNESS_SOURCES = {"order_lines": "paid_time", "activity_day": "day", "crm_orders": "pay_time"}


def source_freshness(tables: Tables, window_end: dt.date, sources: dict[str, str] = FRESHNESS_SOURCES) -> DataFrame:
    """Latest source day per table against the window end; judged by the data, never the clock."""
    parts = []
    for name, col in sources.items():
        df = tables[name]
        day = day_int_to_date("day") if col == "day" else F.to_date(col)
        parts.append(df.agg(F.lit(name).alias("table_name"), F.max(day).alias("latest_day")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn(
        "status", F.when(F.col("latest_day") >= F.lit(window_end), "passed").otherwise("failed")
    )


def source_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return source_freshness(Tables(spark, root), dt.date(2026, 8, 31))


def _profile_sql(name: str, col: str) -> str:
    ts = f"CAST(strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS TIMESTAMP)" if col == "day" else col
    return (
        f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT nullif(trim(user_id), '')) AS users, "
        f"count(*) FILTER (WHERE nullif(trim(user_id), '') IS NULL) AS missing_users, "
        f"min({ts}) AS earliest, max({ts}) AS latest FROM {name}"
    )


# Reference SQL: one profile row per raw user table.
PROFILE_SOURCES_SQL = "\nUNION ALL\n".join(_profile_sql(n, c) for n, c in EVENT_TIME.items())

# Reference SQL: label values and team elements with row counts.
ENUMERATE_VALUES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM order_lines GROUP BY {c}"
     for c in LABEL_COLUMNS]
    + ["SELECT 'team_names', v, count(*) FROM (SELECT unnest(list_distinct(team_names)) AS v FROM order_lines "
       "WHERE team_names IS NOT NULL) GROUP BY v"]
)

# Reference SQL: repeated line ids.
LINE_KEY_CHECK_SQL = """
WITH c AS (SELECT line_id, count(*) AS copies FROM order_lines GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT line_id, count(*) AS variants FROM (SELECT DISTINCT * FROM order_lines
      WHERE line_id IN (SELECT line_id FROM c)) GROUP BY 1)
SELECT c.line_id, c.copies, CASE WHEN v.variants = 1 THEN 'duplicate' ELSE 'conflict' END AS kind,
       CASE WHEN v.variants = 1 THEN 'warning' ELSE 'failed' END AS status
FROM c JOIN v USING (line_id)
"""

# Reference SQL: freshness against 31 August 2026.
SOURCE_FRESHNESS_SQL = """
WITH x AS (
  SELECT 'order_lines' AS table_name, max(CAST(paid_time AS DATE)) AS latest_day FROM order_lines
  UNION ALL SELECT 'activity_day', max(strptime(CAST(day AS VARCHAR), '%Y%m%d')::DATE) FROM activity_day
  UNION ALL SELECT 'crm_orders', max(CAST(pay_time AS DATE)) FROM crm_orders
)
SELECT table_name, latest_day, CASE WHEN latest_day >= DATE '2026-08-31' THEN 'passed' ELSE 'failed' END AS status
FROM x
"""
