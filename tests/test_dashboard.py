from pyspark.sql import functions as F

from cohortica.plans import dashboard, kpi
from tests.compare import assert_same_rows


def test_early_series_share_matches_reference(spark, root, duck):
    assert_same_rows(dashboard.early_series_share_job(spark, root), duck, dashboard.EARLY_SERIES_SHARE_SQL)


def test_early_series_mix_matches_reference(spark, root, duck):
    assert_same_rows(dashboard.early_series_mix_job(spark, root), duck, dashboard.EARLY_SERIES_MIX_SQL)


def test_daily_series_is_dense_and_agrees_with_its_parts(spark, root):
    daily = dashboard.daily_kpi_series_job(spark, root)
    rows = daily.collect()
    assert len(rows) == 62
    assert [r.day for r in rows] == sorted(r.day for r in rows)
    for prev, cur in zip(rows, rows[1:]):
        assert cur.cum_revenue >= prev.cum_revenue - 1e-6
        assert cur.cum_tail_users >= prev.cum_tail_users
    rev = kpi.daily_revenue_job(spark, root).agg(F.sum("revenue")).first()[0]
    assert abs(rows[-1].cum_revenue - rev) < 1e-6
    fam = kpi.family_share_job(spark, root).agg(F.sum("family_orders")).first()[0]
    assert sum(r.family_orders for r in rows) == fam


def test_summary_totals_equal_the_series(spark, root):
    daily = dashboard.daily_kpi_series_job(spark, root)
    (s,) = dashboard.kpi_summary_job(spark, root).collect()
    total = daily.agg(F.sum("revenue"), F.sum("new_users")).first()
    assert abs(s.revenue - total[0]) < 1e-6 and s.new_users == total[1]
    (ly,) = dashboard.last_year_comparators_job(spark, root).collect()
    assert abs(s.ly_revenue - ly.revenue) < 1e-6
    assert ly.window_start.year == 2025


def test_targets_add_up_across_months(spark, root):
    import datetime as dt

    from cohortica.plans.dashboard import daily_kpi_series_job

    rows = daily_kpi_series_job(spark, root).select("day", "cum_target", "reported_cum_revenue").collect()
    level = {r.day: r.cum_target for r in rows}
    assert abs(level[dt.date(2026, 8, 1)] - 121_493_329.05) < 0.01
    assert all(level[dt.date(2026, 8, 1)] >= v for d, v in level.items() if d.month == 7)
    reported = {r.day: r.reported_cum_revenue for r in rows}
    assert reported[dt.date(2026, 8, 1)] >= reported[dt.date(2026, 7, 31)]
