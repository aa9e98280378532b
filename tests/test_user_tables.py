"""Tables of users by month and cohort, against plain SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortica.functions.labels import LEAD_IN_RULES, product_class_on
from cohortica.plans import lead_ins, user_months
from tests.compare import assert_same_rows

CASES = [(user_months.user_month_job, user_months.USER_MONTH_SQL),
         (lead_ins.lead_in_cohorts_job, lead_ins.LEAD_IN_COHORTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, odd_root, odd_duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
    assert_same_rows(job(spark, odd_root), odd_duck, sql)


def test_a_product_rule_holds_on_its_own_days_only(spark):
    # made-up lines around the turn of the year
    rows = [(dt.date(2024, 12, 31), None, 198.0), (dt.date(2025, 1, 1), None, 198.99), (dt.date(2025, 12, 31), "x", 198.0),
            (dt.date(2026, 1, 1), None, 198.0), (dt.date(2026, 1, 1), "reservoir", 1.0), (dt.date(2025, 6, 1), "reservoir", 198.0),
            (dt.date(2025, 6, 1), None, 199.0), (None, None, 198.0)]
    lines = spark.createDataFrame(rows, "day date, strategy_type string, list_price double")
    found = [r[0] for r in lines.select(product_class_on(F.col("day"), LEAD_IN_RULES)).collect()]
    assert found == [None, "p198", "p198", None, "reservoir", "reservoir", None, None]
