"""The brief, order reconciliation, department mix, alert list, activity split and the long metric table."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from cohortica.plans import brief, effort, reconciliation
from cohortica.plans.review import cohort_conversion, metric_table
from cohortica.session import ensure_checkpoint_dir
from tests.compare import assert_same_rows

JOBS = {
    "brief": (brief.monthly_brief_job, brief.MONTHLY_BRIEF_SQL),
    "reconciliation": (reconciliation.order_reconciliation_job, reconciliation.ORDER_RECONCILIATION_SQL),
    "departments": (reconciliation.department_mix_job, reconciliation.DEPARTMENT_MIX_SQL),
    "alerts": (effort.effort_alerts_job, effort.EFFORT_ALERTS_SQL),
    "activity split": (cohort_conversion.reservoir_activity_split_job, cohort_conversion.RESERVOIR_ACTIVITY_SPLIT_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference(spark, root, duck, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, root), duck, sql, ordered=name == "alerts")


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_on_odd_rows(spark, odd_root, odd_duck, name):
    job, sql = JOBS[name]
    assert_same_rows(job(spark, odd_root), odd_duck, sql)


def test_order_amounts_count_once(spark):
    # Made up for the test: a right order with a repeated row, one that misses 5.00, one with two order amounts.
    july, august = dt.datetime(2026, 7, 31, 23), dt.datetime(2026, 8, 1, 1)
    rows = [(1, "a", july, 30.0, 10.0), (2, "a", august, 30.0, 20.0), (2, "a", august, 30.0, 20.0),
            (3, "b", august, 25.0, 20.0), (4, "c", august, 7.0, 4.0), (5, "c", august, 8.0, 4.0)]
    lines = spark.createDataFrame(rows, "line_id long, order_id string, paid_time timestamp_ntz, order_amount double, "
                                        "line_amount double").withColumn("is_test_user", F.lit(0))
    months, wrong = reconciliation.reconcile_orders(lines, f"{ensure_checkpoint_dir(spark)}/{uuid.uuid4().hex}")
    assert sorted(map(tuple, months.collect())) == [
        (dt.date(2026, 7, 1), 1, 30.0, 30.0, 0.0, 0, 0), (dt.date(2026, 8, 1), 2, 33.0, 28.0, 5.0, 1, 1)]
    assert sorted(r.order_id for r in wrong.collect()) == ["b", "c"]


def test_month_to_date_keeps_to_its_month():
    assert brief.month_to_date(dt.date(2026, 3, 31), 1).label() == "2026-02-01~2026-02-28"
    assert brief.month_to_date(dt.date(2026, 1, 10), 1).label() == "2025-12-01~2025-12-10"


def test_metric_table_holds_every_result_once(spark, root):
    table = metric_table.review_metric_table_job(spark, root).cache()
    keys = ["module", "period", "channel", "cell", "metric"]
    assert table.groupBy(*keys).count().where("count > 1").isEmpty()
    assert {r.module for r in table.select("module").distinct().collect()} == set(metric_table.RESULTS)
    assert table.where("definition_id IS NULL OR version IS NULL OR source_day IS NULL").isEmpty()
    missing = table.where("source_status = 'missing'")
    assert missing.where("value IS NOT NULL").isEmpty() and missing.select("metric").distinct().count() == 2
    split = cohort_conversion.reservoir_activity_split_job(spark, root).groupBy("period", "channel").agg(
        F.sum("source_users").cast("double").alias("users"))
    whole = table.where("module = 'reservoir' AND metric = 'source_users' AND cell = 'all'")
    assert split.count() == 6 and split.join(whole, ["period", "channel"]).where("users != value").isEmpty()
    table.unpersist()
