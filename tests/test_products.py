import pytest

from cohortica.plans import products
from tests.compare import assert_same_rows

CASES = [
    (products.category_revenue_job, products.CATEGORY_REVENUE_SQL, True),
    (products.active_pool_products_job, products.ACTIVE_POOL_PRODUCTS_SQL, False),
    (products.segment_bundle_matrix_job, products.SEGMENT_BUNDLE_MATRIX_SQL, False),
    (products.presale_totals_job, products.PRESALE_TOTALS_SQL, False),
    (products.repurchase_rate_job, products.REPURCHASE_RATE_SQL, False),
    (products.addon_attach_job, products.ADDON_ATTACH_SQL, False),
    (products.eligibility_conversion_job, products.ELIGIBILITY_CONVERSION_SQL, False),
    (products.prior_purchase_split_job, products.PRIOR_PURCHASE_SPLIT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql, ordered):
    assert_same_rows(job(spark, root), duck, sql, ordered=ordered)
