import datetime as dt

import pytest

from cohortica.config import CampaignRequest
from cohortica.plans.quality import review_checks as rc
from cohortica.plans.review import pack
from cohortica.sources.tables import Tables
from tests.compare import assert_same_rows

FIXED = [
    (rc.check_numeric_values_job, rc.check_numeric_values_sql()),
    (rc.check_rate_range_job, rc.check_rate_range_sql()),
    (rc.check_zero_denominator_job, rc.check_zero_denominator_sql()),
    (rc.check_channel_sum_job, rc.check_channel_sum_sql()),
    (rc.check_conservation_job, rc.check_conservation_sql()),
    (rc.check_daily_series_job, rc.check_daily_series_sql()),
    (pack.pair_periods_job, pack.PAIR_PERIODS_SQL),
]


@pytest.mark.parametrize("job,sql", FIXED, ids=[c[0].__name__ for c in FIXED])
def test_fixed_checks_match_reference(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", FIXED, ids=[c[0].__name__ for c in FIXED])
def test_fixed_checks_match_reference_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_root), odd_duck, sql)


def test_pair_periods_rejects_a_repeated_key(spark):
    long = spark.createDataFrame(
        [("m", "current", "app", "", "x", 1.0, False), ("m", "current", "app", "", "x", 2.0, False)],
        pack.LONG_SCHEMA)
    with pytest.raises(Exception, match="repeated key"):
        pack.pair_periods(long).collect()


def test_checks_flag_made_up_bad_values(spark):
    # made-up paired rows with deliberate faults
    rows = [
        ("active_efficiency", "app", "", "conversion", 1.5, 0.5, 1.0, None, "complete", False),
        ("active_efficiency", "app", "", "payers", 4.0, 1.0, 3.0, 3.0, "complete", False),
        ("active_efficiency", "app", "", "active_users", 2.0, 0.0, 2.0, None, "complete", False),
        ("user_segments", "app", "dimension=layer;layer=unmapped;stage=-", "active_users", 3.0, None, None, None,
         "missing_last_year", False),
    ]
    paired = spark.createDataFrame(rows, "module string, channel string, segment string, metric string, "
                                         "current_value double, last_year_value double, absolute_change double, "
                                         "relative_change double, status string, missing_source boolean")
    formulas = {(r.period, r.status) for r in rc.check_formulas(paired).collect()}
    # 4 payers / 2 active users is 2.0, not the reported 1.5; last year divides by 0 and is skipped
    assert formulas == {("current", "failed")}
    values = {(r.metric, r.detail) for r in rc.check_values(paired).collect()}
    assert ("conversion", "out_of_range") in values
    zero = [r for r in rc.check_zero_denominators(paired).collect()]
    assert {(r.period, r.status) for r in zero} >= {("last_year", "failed")}
    assert rc.check_unknown_layer(paired).count() == 1


def test_review_run_writes_a_new_snapshot_and_isolates_failures(spark, root, tmp_path):
    t = Tables(spark, root)
    base = str(tmp_path)
    statuses, snap = pack.run_campaign_review(spark, t, pack.REVIEW_REQUEST, base=base)
    got = {r.module: (r.status, r.rows) for r in statuses.collect()}
    assert set(got) == {"overview", "active_efficiency", "user_segments", "product_structure", "deposit", "reservoir",
                        "high_value", "sales_funnel"}
    assert all(s == "success" and n > 0 for s, n in got.values())
    _, snap2 = pack.run_campaign_review(spark, t, pack.REVIEW_REQUEST, base=base, modules=["overview"])
    assert snap2 != snap
    summary = spark.read.parquet(f"{snap}/findings_summary").first()
    assert summary.passed > 0
    log = spark.read.parquet(f"{snap}/run_log").collect()
    assert all(r.latest_source_day for r in log)

    broken = dict(pack.MODULES)
    original = pack.MODULES["high_value"]

    def boom(tables, req):
        raise RuntimeError("made-up failure for the test")

    pack.MODULES["high_value"] = pack.Module("high_value", boom, original.keys, original.sources, required=False)
    try:
        statuses, _ = pack.run_campaign_review(spark, t, pack.REVIEW_REQUEST, base=base,
                                               modules=["overview", "high_value"])
    finally:
        pack.MODULES.clear()
        pack.MODULES.update(broken)
    got = {r.module: (r.status, r.rows) for r in statuses.collect()}
    assert got["high_value"] == ("failed", 0) and got["overview"][0] == "success"


def test_malformed_requests_fail_early():
    with pytest.raises(ValueError):
        CampaignRequest.create("x", "2026-08-31", "2026-07-01", 1, "2026-08-01")
    with pytest.raises(ValueError):
        CampaignRequest.create("x", "2024-02-29", "2024-03-31", 1, "2024-03-01")


def test_unset_source_window_is_not_applicable(spark, root, tmp_path):
    req = CampaignRequest.create("no_sources", "2026-07-01", "2026-08-31", 1.0, dt.date(2026, 8, 31))
    statuses, _ = pack.run_campaign_review(spark, Tables(spark, root), req, base=str(tmp_path),
                                           modules=["deposit", "overview"])
    got = {r.module: r.status for r in statuses.collect()}
    assert got == {"deposit": "not_applicable", "overview": "success"}


def test_run_on_written_slices_equals_modules_on_whole_tables(spark, root, tmp_path):
    from tests.compare import rows_of_spark

    t = Tables(spark, root)
    names = ["high_value", "deposit", "reservoir"]
    _, snap = pack.run_campaign_review(spark, t, pack.REVIEW_REQUEST, base=str(tmp_path), modules=names)
    for n in names:
        direct = pack.pair_periods(pack.module_long(t, pack.REVIEW_REQUEST, n))
        written = spark.read.parquet(f"{snap}/modules/{n}").select(*direct.columns)
        assert sorted(rows_of_spark(direct), key=str) == sorted(rows_of_spark(written), key=str)


def test_lead_in_cohort_has_its_own_window(spark, root, tmp_path):
    req = CampaignRequest.create("lead_in", "2026-07-01", "2026-08-31", 1.0, dt.date(2026, 8, 31),
                                 reservoir_source=("2026-04-01", "2026-06-30"))
    statuses, snap = pack.run_campaign_review(spark, Tables(spark, root), req, base=str(tmp_path),
                                              modules=["reservoir"])
    assert [tuple(r)[:2] for r in statuses.collect()] == [("reservoir", "success")]
    users = spark.read.parquet(f"{snap}/modules/reservoir").where(
        "metric = 'source_users' AND channel = 'total' AND segment LIKE 'dimension=all%'").first().current_value
    lines = spark.read.parquet(f"{root}/order_lines.parquet").where(
        "strategy_type = 'reservoir' AND is_test_user = 0 AND channel_attr IN ('app', 'telesales') AND trim(user_id) != ''"
        " AND paid_time >= '2026-04-01' AND paid_time < '2026-07-01'")
    assert users == lines.selectExpr("trim(user_id)").distinct().count()


def test_every_metric_and_section_is_covered(spark, root):
    from cohortica.plans import adhoc
    from cohortica.plans.quality.review_checks import metric_catalog

    known = {(r.module, r.metric) for r in adhoc.metric_dictionary_job(spark, root).collect()}
    assert {(r.module, r.metric) for r in metric_catalog(spark).collect()} <= known
    sections = {r.section for r in pack.route_sections_job(spark, root).select("section").distinct().collect()}
    assert sections == {name for name, _ in pack.SECTIONS}
