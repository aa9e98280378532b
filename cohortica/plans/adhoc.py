"""Analyst-facing jobs: parameterised ad hoc SQL, exports, dashboard snapshots, read-back checks and the
metric dictionary.

Ad hoc SQL runs in Spark against the raw tables registered as session views;
parameters are bound by Spark's named parameter markers (``:name``), never by
string formatting, and the whole result is written, without a row cap.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.session import ensure_checkpoint_dir
from cohortica.sources.export import export_result, kpi_snapshot, read_latest, verify_readback
from cohortica.sources.tables import Tables

RAW_TABLES = ("order_lines", "activity_day", "behavior_day", "registrations", "crm_orders", "org_units", "calls",
              "leads", "contact_log", "service_intervals", "effort_facts", "daily_targets")


def register_views(spark: SparkSession, root: str, tables=RAW_TABLES) -> None:
    """Expose the raw tables as temporary views named after the tables (this session only)."""
    t = Tables(spark, root)
    for name in tables:
        t[name].createOrReplaceTempView(name)


def run_adhoc(spark: SparkSession, root: str, sql: str, params: dict, target: str, fmt: str = "parquet") -> str:
    """Run a parameterised query over the tables and export its full result with the query and timing."""
    register_views(spark, root)
    df = spark.sql(sql, args=params)
    return export_result(df, target, fmt=fmt, metadata={
        "sql": sql, "params": {k: str(v) for k, v in params.items()}, "source": root})


def _run_folder(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


# An analyst's question: paid revenue, orders and buyers per day and attribution within a window.
ADHOC_DAILY_ATTRIBUTION = """
SELECT CAST(paid_time AS DATE) AS day, channel_attr, sum(line_amount) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT trim(user_id)) AS buyers
FROM (SELECT DISTINCT * FROM order_lines)
WHERE status = 'paid' AND is_test_user = 0 AND paid_time >= :start AND paid_time < :end
GROUP BY 1, 2
"""


def adhoc_query_job(spark: SparkSession, root: str) -> DataFrame:
    path = run_adhoc(spark, root, ADHOC_DAILY_ATTRIBUTION,
                     {"start": dt.datetime(2026, 7, 1), "end": dt.datetime(2026, 9, 1)}, _run_folder(spark, "adhoc"))
    return spark.read.parquet(f"{path}/data")


def export_result_job(spark: SparkSession, root: str) -> DataFrame:
    """Export the category revenue report as CSV files and as a replaced (versioned) Parquet table."""
    from cohortica.plans.products import category_revenue_job

    df = category_revenue_job(spark, root)
    folder = _run_folder(spark, "export")
    export_result(df, f"{folder}/files", fmt="csv", metadata={"report": "category_revenue"})
    export_result(df, f"{folder}/table", fmt="parquet", metadata={"report": "category_revenue"}, replace=True)
    return read_latest(spark, f"{folder}/table")


# Columns of the daily dashboard that may be published: aggregates only.
DASHBOARD_COLUMNS = ["day", "app_revenue", "sales_revenue", "revenue", "cum_revenue", "new_users", "cum_new_users",
                     "tail_users", "cum_tail_users", "family_share", "extended_share", "renewal_rate", "cum_target",
                     "target_progress"]


def kpi_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    from cohortica.plans.dashboard import daily_kpi_series_job

    return kpi_snapshot(daily_kpi_series_job(spark, root), DASHBOARD_COLUMNS, _run_folder(spark, "kpi_snapshot"))


def verify_readback_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily revenue series, read it back and compare it with the series computed again."""
    from cohortica.plans.kpi import daily_revenue_job

    path = export_result(daily_revenue_job(spark, root), _run_folder(spark, "readback"), fmt="parquet")
    return verify_readback(daily_revenue_job(spark, root), spark.read.parquet(f"{path}/data"), ["day"])


def metric_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    """The metric dictionary of the review modules as valid when the values were saved, with each metric's rows."""
    from cohortica.plans.review.catalog import metric_dictionary
    from cohortica.plans.review.history import publish_definitions, with_definitions
    from cohortica.plans.review.pack import saved_rows, saved_run

    observed = saved_rows(spark, saved_run(spark, root)).groupBy("module", "metric", "updated_at").agg(
        F.count("*").alias("observed_rows"))
    target = _run_folder(spark, "metric_dictionary")
    publish_definitions(metric_dictionary(spark), target, observed.agg(F.min("updated_at")).first()[0])
    return with_definitions(observed, target)
