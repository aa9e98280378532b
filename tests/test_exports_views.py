import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortica.plans import adhoc, views
from cohortica.sources.export import export_result, kpi_snapshot, read_latest, verify_readback
from tests.compare import assert_same_rows

ADHOC_SQL = """
SELECT CAST(paid_time AS DATE) AS day, channel_attr, sum(line_amount), count(DISTINCT order_id),
       count(DISTINCT trim(user_id))
FROM (SELECT DISTINCT * FROM order_lines)
WHERE status = 'paid' AND is_test_user = 0 AND paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
GROUP BY 1, 2
"""


def test_adhoc_query_saves_the_full_result(spark, root, duck):
    assert_same_rows(adhoc.adhoc_query_job(spark, root), duck, ADHOC_SQL)


def test_replaced_table_reads_the_newest_version(spark, tmp_path):
    target = str(tmp_path / "t")
    export_result(spark.createDataFrame([(1, "a")], "k int, v string"), target, replace=True)
    export_result(spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), target, replace=True)
    assert sorted(r.k for r in read_latest(spark, target).collect()) == [2, 3]
    with pytest.raises(Exception):
        export_result(spark.createDataFrame([(1, "a")], "k int, v string"), target + "/files")
        export_result(spark.createDataFrame([(1, "a")], "k int, v string"), target + "/files")


def test_snapshot_refuses_personal_columns(spark, tmp_path):
    df = spark.createDataFrame([("u1", 3)], "user_id string, n int")
    with pytest.raises(ValueError):
        kpi_snapshot(df, ["user_id", "n"], str(tmp_path))
    assert kpi_snapshot(df, ["n"], str(tmp_path)).columns == ["n"]


def test_readback_finds_changed_values(spark):
    a = spark.createDataFrame([(1, 1.0), (2, 2.0)], "k int, v double")
    b = spark.createDataFrame([(1, 1.0), (2, 2.5)], "k int, v double")
    got = {r.check_id: (r.status, r.failures) for r in verify_readback(a, b, ["k"]).collect()}
    assert got == {"columns": ("passed", 0), "rows": ("passed", 0), "values": ("failed", 1)}


def test_monthly_views_mix_uses_mtd_only_for_the_report_month(spark, root):
    mv = {(r.view, r.month): r for r in views.monthly_views_job(spark, root).collect()}
    aug, jul = dt.date(2026, 8, 1), dt.date(2026, 7, 1)
    assert mv[("MIX", aug)].active_users == mv[("MTD", aug)].active_users
    assert mv[("MIX", jul)].active_users == mv[("FULL_MONTH", jul)].active_users
    assert mv[("MIX", aug)].ly_active_users == mv[("MTD", aug)].ly_active_users


def test_revenue_contribution_products_sum_to_channel_revenue(spark, root):
    rc = views.revenue_contribution_job(spark, root)
    for r in rc.groupBy("channel", "dimension").agg(F.sum("revenue_share").alias("s")).collect():
        assert abs(r.s - 1) < 1e-9
