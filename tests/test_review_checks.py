"""Checks without a fixed form, tested against brute-force recomputation and made-up faults."""

import pytest
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026
from cohortica.plans import adhoc
from cohortica.plans.quality import review_checks as rc
from cohortica.plans.review import cohort_conversion, pack
from cohortica.sources.tables import Tables


@pytest.fixture(scope="module")
def paired(spark, root):
    t = Tables(spark, root)
    names = ["overview", "active_efficiency", "user_segments", "deposit", "sales_funnel"]
    long = None
    for n in names:
        part = pack.module_long(t, pack.REVIEW_REQUEST, n)
        long = part if long is None else long.unionByName(part)
    return pack.pair_periods(long).cache()


def test_clean_modules_have_no_required_metric_failures(spark, paired):
    names = ["overview", "active_efficiency", "user_segments", "deposit", "sales_funnel"]
    statuses = spark.createDataFrame([(n, "success", 1) for n in names], pack.STATUS_SCHEMA)
    found = rc.check_required(paired, statuses, rc.metric_catalog(spark))
    assert found.where(F.col("check_id") != "missing_period").count() == 0
    dropped = paired.where(~((F.col("module") == "deposit") & (F.col("metric") == "tail_rate")))
    missing = rc.check_required(dropped, statuses, rc.metric_catalog(spark)).where(
        F.col("check_id") == "missing_metric").collect()
    assert [(r.module, r.metric) for r in missing] == [("deposit", "tail_rate")]


def test_optional_source_warns_once_per_module(paired):
    rows = rc.check_optional_source(paired).collect()
    assert [(r.module, r.status, r.detail) for r in rows] == [
        ("sales_funnel", "warning", "messenger_add_rate,messenger_added_users")]


def test_channel_unverifiable_matches_brute_force(paired):
    got = {r.module: (r.actual, r.expected) for r in rc.check_channel_unverifiable(paired).collect()}
    pdf = rc.by_period(paired).where(F.col("metric").isin(*rc.PEOPLE_METRICS)).toPandas()
    want = {}
    for (module, period, segment, metric), g in pdf.groupby(["module", "period", "segment", "metric"]):
        chans = dict(zip(g.channel, g.value))
        if "total" in chans and ({"app", "sales"} & set(chans)):
            parts = sum(v for c, v in chans.items() if c in ("app", "sales") and v == v)
            bad = abs(chans["total"] - parts) > 0.01
            m, c = want.get(module, (0, 0))
            want[module] = (m + bad, c + 1)
    assert got == {k: (float(m), float(c)) for k, (m, c) in want.items() if m > 0}


def test_formulas_pass_on_computed_modules(paired):
    assert rc.check_formulas(paired).where(F.col("status") == "failed").count() == 0
    assert rc.check_formula_operands(paired).where(F.col("status") == "failed").count() == 0


def test_shares_are_recomputed_from_the_row_that_holds_their_whole(spark):
    # made-up values; the share of the high-value pool is wrong on purpose
    values = [
        ("active_efficiency", "app", "", "active_users", 2.0), ("active_efficiency", "total", "", "active_users", 8.0),
        ("active_efficiency", "app", "", "active_share", 0.25),
        ("user_segments", "app", "dimension=layer;layer=new;stage=-", "active_users", 1.0),
        ("user_segments", "app", "dimension=layer;layer=new;stage=-", "active_share", 0.5),
        ("product_structure", "app", "dimension=product;layer=-;stage=-;product=retail", "orders", 3.0),
        ("product_structure", "app", "dimension=product;layer=-;stage=-;product=all", "orders", 4.0),
        ("product_structure", "app", "dimension=product;layer=-;stage=-;product=retail", "order_share", 0.75),
        ("overview", "app", "dimension=all", "revenue", 100.0), ("high_value", "app", "dimension=all;value=-", "revenue", 40.0),
        ("high_value", "app", "dimension=all;value=-", "revenue_share", 0.6)]
    long = spark.createDataFrame([(m, "current", c, s, n, v, False) for m, c, s, n, v in values], pack.LONG_SCHEMA)
    found = {(r.module, r.metric): (r.status, r.expected) for r in rc.check_shares(pack.pair_periods(long)).collect()}
    assert found == {("active_efficiency", "active_share"): ("passed", 0.25), ("user_segments", "active_share"): ("passed", 0.5),
                     ("product_structure", "order_share"): ("passed", 0.75), ("high_value", "revenue_share"): ("failed", 0.4)}


def test_stage_coverage_matches_brute_force(paired):
    rows = {(r.module, r.period, r.channel, r.metric, r.segment): r.actual for r in rc.check_stage_coverage(paired).collect()}
    pdf = rc.by_period(paired).where("metric IN ('active_users', 'source_users')").toPandas()
    pdf = pdf[pdf.segment.str.contains("^dimension=(?:layer_x_)?stage")
              & pdf.segment.str.contains("layer=(?:-|new|old_unpaid|renewal|high_value|unmapped);")]
    compared = set()
    for (module, period, channel, metric, cut), g in pdf.groupby(
            ["module", "period", "channel", "metric", pdf.segment.str.extract("^([^;]*)", expand=False)]):
        total = g.value.sum()
        known = g[~g.segment.str.contains("stage=unknown")].value.sum()
        if total > 0:
            assert abs(rows[(module, period, channel, metric, cut)] - known / total) < 1e-9
            compared.add((module, cut))
    assert {("deposit", "dimension=layer_x_stage"), ("user_segments", "dimension=stage"),
            ("sales_funnel", "dimension=stage")} <= compared


def test_faults_in_sums_over_layers_and_stages_are_found(paired):
    assert {r.status for r in rc.check_segment_sums(paired).collect()} == {"passed"}
    # made-up fault: one parent layer gains a user
    off = ((F.col("module") == "user_segments") & F.col("segment").startswith("dimension=layer;layer=renewal;")
           & (F.col("metric") == "payers") & (F.col("channel") == "app"))
    broken = paired.withColumn("current_value", F.col("current_value") + F.when(off, 1).otherwise(0))
    failed = rc.check_segment_sums(broken).where("status = 'failed'").collect()
    assert [(r.period, r.channel, r.segment, r.metric) for r in failed] == [("current", "app", "dimension=layer", "payers")]


def test_review_has_service_revenue_and_the_tails_part_of_all_revenue(paired):
    values = {(r.module, r.channel, r.metric): r.current_value for r in paired.where(
        "segment IN ('dimension=all', 'dimension=service') OR segment LIKE 'dimension=all;layer=-%'").collect()}
    for channel in ("app", "sales", "total"):
        assert values["overview", channel, "service_revenue"] + values["overview", channel, "non_service_revenue"] == (
            pytest.approx(values["overview", channel, "revenue"]))
        assert values["deposit", channel, "tail_revenue_share"] == pytest.approx(
            values["deposit", channel, "tail_revenue"] / values["overview", "total", "revenue"])
    shares = rc.check_shares(paired).where("module = 'deposit' AND metric = 'tail_revenue_share'")
    assert {r.status for r in shares.collect()} == {"passed"}


def test_dimension_sum_passes_and_catches_a_fault(spark, root):
    assert rc.check_dimension_sum_job(spark, root).where(F.col("status") != "passed").count() == 0
    from cohortica.plans.review import active_efficiency, segments

    seg = segments.review_user_segments_job(spark, root)
    # made-up fault: one stage cell loses a user
    broken = seg.withColumn("active_users", F.when(
        (F.col("dimension") == "stage") & (F.col("stage") == "unknown") & (F.col("period") == "current")
        & (F.col("channel") == "app"), F.col("active_users") - 1).otherwise(F.col("active_users")))
    eff = active_efficiency.review_active_efficiency_job(spark, root)
    bad = rc.check_dimension_sum(broken, eff).where(F.col("status") == "failed").collect()
    assert [(r.period, r.channel, r.dimension, r.metric) for r in bad] == [("current", "app", "stage", "active_users")]


def test_destination_overlap_counts_the_same_tail_users(spark, root):
    dest = {(r.period, r.channel): r.tail_users for r in
            rc.deposit_destinations(Tables(spark, root).order_lines, SUMMER_2026).collect()}
    dep = {(r.period, r.channel): r.tail_users for r in
           cohort_conversion.review_deposit_conversion_job(spark, root).collect() if r.tail_users}
    assert dest == dep
    for r in rc.check_destination_overlap_job(spark, root).collect():
        assert r.status == ("passed" if r.actual == r.expected else "warning")


def test_every_paired_row_has_one_section(paired):
    routed = pack.route_sections(paired)
    assert routed.where(F.col("section").isNull()).count() == 0
    heads = routed.where(F.col("section") == "headline").select("module", "channel").distinct().collect()
    assert {(r.module, r.channel) for r in heads} == {("overview", "total")}
    staged = routed.where("section = 'stages'").selectExpr("module", "split(segment, ';')[0] AS cut").distinct().collect()
    assert {tuple(r) for r in staged} == {("user_segments", "dimension=stage"), ("user_segments", "dimension=layer_x_stage")}


def test_metric_dictionary_covers_the_catalog(spark, root):
    d = adhoc.metric_dictionary_job(spark, root).collect()
    assert d and all(r.definition and r.dimensions == sorted(r.dimensions) for r in d)
    ratios = {(r.module, r.metric): r.formula for r in d if r.formula}
    assert ratios[("active_efficiency", "conversion")] == "payers / active_users"
