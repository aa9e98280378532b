from cohortica.plans.review import active_efficiency as ae
from cohortica.plans.review import cohort_conversion as cc
from tests.compare import assert_same_rows


def test_active_efficiency_matches_reference(spark, root, duck):
    df = ae.review_active_efficiency_job(spark, root)
    assert df.count() == 6
    assert_same_rows(df, duck, ae.ACTIVE_EFFICIENCY_SQL)


def test_deposit_conversion_matches_reference(spark, root, duck):
    df = cc.review_deposit_conversion_job(spark, root)
    assert df.count() == 6
    assert_same_rows(df, duck, cc.DEPOSIT_CONVERSION_SQL)


def test_reservoir_conversion_matches_reference(spark, root, duck):
    assert_same_rows(cc.review_reservoir_conversion_job(spark, root), duck, cc.RESERVOIR_CONVERSION_SQL)
