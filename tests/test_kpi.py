import pytest

from cohortica.plans import kpi, pacing
from tests.compare import assert_same_rows

CASES = [
    (kpi.daily_revenue_job, kpi.DAILY_REVENUE_SQL, 62),
    (kpi.daily_new_users_job, kpi.DAILY_NEW_USERS_SQL, 62),
    (kpi.deposit_headcount_job, kpi.DEPOSIT_HEADCOUNT_SQL, 1),
    (kpi.deposit_tail_curve_job, kpi.DEPOSIT_TAIL_CURVE_SQL, 62),
    (kpi.reservoir_upgrade_curve_job, kpi.RESERVOIR_UPGRADE_CURVE_SQL, 5),
    (kpi.reservoir_conversion_curve_job, kpi.RESERVOIR_CONVERSION_CURVE_SQL, 153 + 62),
    (kpi.family_share_job, kpi.FAMILY_SHARE_SQL, 62),
    (kpi.high_value_renewal_job, kpi.HIGH_VALUE_RENEWAL_SQL, 62),
]


@pytest.mark.parametrize("job,sql,rows", CASES, ids=[c[0].__name__ for c in CASES])
def test_daily_series_match_reference(spark, root, duck, job, sql, rows):
    df = job(spark, root)
    assert df.count() == rows
    assert_same_rows(df, duck, sql)


PACING = [
    (pacing.channel_progress_job, pacing.CHANNEL_PROGRESS_SQL),
    (pacing.target_pacing_job, pacing.TARGET_PACING_SQL),
    (pacing.attainment_status_job, pacing.ATTAINMENT_STATUS_SQL),
]


@pytest.mark.parametrize("job,sql", PACING, ids=[c[0].__name__ for c in PACING])
def test_pacing_matches_reference(spark, root, duck, job, sql):
    df = job(spark, root)
    assert df.count() > 0
    assert_same_rows(df, duck, sql)
