import pytest

from cohortica.plans import growth
from tests.compare import assert_same_rows, rows_of_duck

CASES = [
    (growth.monthly_active_job, growth.MONTHLY_ACTIVE_SQL),
    (growth.month_comparison_job, growth.MONTH_COMPARISON_SQL),
    (growth.active_structure_job, growth.ACTIVE_STRUCTURE_SQL),
    (growth.cohort_retention_job, growth.COHORT_RETENTION_SQL),
    (growth.revenue_drivers_job, growth.REVENUE_DRIVERS_SQL),
    (growth.registration_cohorts_job, growth.REGISTRATION_COHORTS_SQL),
    (growth.new_user_ltv_job, growth.NEW_USER_LTV_SQL),
    (growth.traffic_mix_job, growth.TRAFFIC_MIX_SQL),
    (growth.ltv_mix_quality_job, growth.LTV_MIX_QUALITY_SQL),
    (growth.learning_engagement_job, growth.LEARNING_ENGAGEMENT_SQL),
    (growth.video_engagement_job, growth.VIDEO_ENGAGEMENT_SQL),
    (growth.practice_engagement_job, growth.PRACTICE_ENGAGEMENT_SQL),
    (growth.active_pool_orders_job, growth.ACTIVE_POOL_ORDERS_SQL),
    (growth.plan_product_mix_job, growth.PLAN_PRODUCT_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


def test_approx_monthly_active_within_tolerance(spark, root, duck):
    got = {(r.month.isoformat(), r.channel): r.active_users for r in growth.approx_monthly_active_job(spark, root).collect()}
    exact = rows_of_duck(duck, """
        WITH r AS (SELECT trim(user_id) AS uid,
                          CAST(date_trunc('month', strptime(CAST(day AS VARCHAR), '%Y%m%d')) AS DATE) AS month,
                          CASE channel_attr WHEN 'app' THEN 'app' WHEN 'telesales' THEN 'sales' END AS ch
                   FROM activity_day WHERE trim(user_id) <> '')
        SELECT month, ch, count(DISTINCT uid) FROM r WHERE ch IS NOT NULL GROUP BY 1, 2
        UNION ALL SELECT month, 'total', count(DISTINCT uid) FROM r GROUP BY 1""")
    assert len(got) == len(exact)
    for month, ch, n in exact:
        est = got[(month, ch)]
        if n < 1000:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_a_group_that_vanished_counts_in_the_yearly_change(spark):
    from cohortica.plans.growth import active_structure

    # made-up activity: an old unpaid and another user last year, two others this year
    rows = [(20250703, "a", "old_unpaid"), (20250703, "b", "new"), (20260703, "b", "new"), (20260704, "c", "new"),
            (20260704, "d", "new")]
    activity = spark.createDataFrame(
        [(day, uid, "app", None, status, status, 0.0) for day, uid, status in rows],
        "day int, user_id string, channel_attr string, grade_name string, pay_status_month string, pay_status_day string, "
        "paid_amount double")
    found = [r for r in active_structure(activity).collect() if r.month.year == 2026]
    assert [(r.user_group, r.change, r.contribution) for r in found] == [("other", 2, 2.0)]
