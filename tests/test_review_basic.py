from cohortica.plans.review import overview as ov
from tests.compare import assert_same_rows


def test_overview_matches_reference(spark, root, duck):
    df = ov.review_overview_job(spark, root)
    assert df.columns == ["period", "channel", "revenue", "orders", "buyers"]
    assert_same_rows(df, duck, ov.OVERVIEW_SQL)


def test_service_revenue_matches_reference(spark, root, duck):
    assert_same_rows(ov.review_service_revenue_job(spark, root), duck, ov.SERVICE_REVENUE_SQL)


def test_target_attainment_matches_reference(spark, root, duck):
    assert_same_rows(ov.review_target_attainment_job(spark, root), duck, ov.TARGET_ATTAINMENT_SQL)
