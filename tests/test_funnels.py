import pytest

from cohortica.plans import funnels
from tests.compare import assert_same_rows

CASES = [
    (funnels.contact_funnel_daily_job, funnels.CONTACT_FUNNEL_DAILY_SQL),
    (funnels.contact_funnel_monthly_job, funnels.CONTACT_FUNNEL_MONTHLY_SQL),
    (funnels.org_revenue_job, funnels.ORG_REVENUE_SQL),
    (funnels.lead_funnel_monthly_job, funnels.LEAD_FUNNEL_MONTHLY_SQL),
    (funnels.lead_coverage_job, funnels.LEAD_COVERAGE_SQL),
    (funnels.call_performance_job, funnels.CALL_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_root), odd_duck, sql)
