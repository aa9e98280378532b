import datetime as dt

from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.ratios import finite_or_null
from cohortica.plans.review import active_efficiency, cohort_conversion, high_value, sales_funnel, segments


def test_segment_stages_add_up_to_activity_totals(spark, root):
    seg = segments.review_user_segments_job(spark, root)
    eff = {(r.period, r.channel): r for r in active_efficiency.review_active_efficiency_job(spark, root).collect()}
    for cut in ("stage",):
        sums = seg.where(F.col("dimension") == cut).groupBy("period", "channel").agg(
            F.sum("active_users").alias("a"), F.sum("payers").alias("p")).collect()
        for r in sums:
            e = eff[(r.period, r.channel)]
            assert (r.a, r.p) == (e.active_users, e.payers)
    # parent layers (children excluded) also add up
    parents = seg.where((F.col("dimension") == "layer") & F.col("layer").isin(
        "new", "old_unpaid", "renewal", "high_value", "unmapped")).groupBy("period", "channel").agg(
        F.sum("active_users").alias("a")).collect()
    for r in parents:
        assert r.a == eff[(r.period, r.channel)].active_users


def test_product_all_row_has_full_shares(spark, root):
    ps = segments.review_product_structure_job(spark, root)
    rows = ps.where((F.col("product") == "all") & (F.col("orders") > 0)).select(
        "order_share", "buyer_share").distinct().collect()
    assert rows and all(abs(r.order_share - 1) < 1e-9 and abs(r.buyer_share - 1) < 1e-9 for r in rows)
    # the grid is dense: 8 products x (1 + 9 layers + 5 stages) cells per period and channel
    assert ps.count() == 2 * 3 * 8 * 15


def test_segment_grid_is_dense(spark, root):
    assert segments.review_user_segments_job(spark, root).count() == 2 * 3 * (9 + 5 + 45)


def test_high_value_children_add_up_to_pool(spark, root):
    hv = high_value.review_high_value_job(spark, root).where(F.col("dimension") == "layer")
    for r in hv.groupBy("period", "channel").agg(
            F.sum(F.when(F.col("value") != "high_value", F.col("pool_users"))).alias("kids"),
            F.sum(F.when(F.col("value") == "high_value", F.col("pool_users"))).alias("pool")).collect():
        assert r.kids == r.pool


def test_funnel_steps_are_nested(spark, root):
    rows = sales_funnel.review_sales_funnel_job(spark, root).collect()
    assert rows
    for r in rows:
        assert r.active_users >= r.claimed_users >= r.called_users >= r.connected_users
        assert r.not_connected_users == r.called_users - r.connected_users
        assert r.messenger_added_users is None


def test_cohort_segments_add_up_to_the_cohort_modules(spark, root):
    from cohortica.plans.review import cohort_conversion as cc

    parents = ["new", "old_unpaid", "renewal", "high_value", "unmapped"]
    seg = cc.review_deposit_segments_job(spark, root)
    assert seg.count() == 2 * 3 * 9 * 5
    sums = seg.where(F.col("layer").isin(*parents)).groupBy("period", "channel").agg(
        F.sum("source_users").alias("s"), F.sum("converted_users").alias("c")).collect()
    base = {(r.period, r.channel): r for r in cc.review_deposit_conversion_job(spark, root).collect()}
    for r in sums:
        assert (r.s, r.c) == (base[(r.period, r.channel)].source_users, base[(r.period, r.channel)].tail_users)


def test_high_value_grid_is_dense_with_bundle_metrics_on_the_bundle_row_only(spark, root):
    hv = high_value.review_high_value_job(spark, root)
    assert hv.count() == 2 * 3 * (5 + 5 + 8)
    prod = hv.where(F.col("dimension") == "product").collect()
    assert all((r.bundle_buyers is None) == (r.value != "bundle") for r in prod)


# The rows of the next two tests are made up.
ACTIVITY = ("day int, user_id string, channel_attr string, paid_amount double, grade_name string, "
            "pay_status_day string, strategy_tag_month string")
LINES = ("line_id bigint, order_id string, user_id string, channel_attr string, paid_time timestamp_ntz, "
         "line_amount double, list_price double, is_test_user int, strategy_type string, category_l1 string")


def test_an_app_user_who_buys_from_a_salesperson_is_a_buyer_of_the_app_row(spark):
    activity = spark.createDataFrame([(20260702, "u1", "app", 0.0, "Grade 1", None, None)], ACTIVITY)
    leads = spark.createDataFrame([("w1", "u1", dt.datetime(2026, 7, 3, 9))],
                                  "worker_id string, user_id string, created_at timestamp_ntz")
    calls = spark.createDataFrame([("c1", "u1", dt.datetime(2026, 7, 4, 9), 1)],
                                  "action_id string, user_id string, call_created_at timestamp_ntz, is_valid_connect int")
    lines = spark.createDataFrame(
        [(1, "o1", "u1", "telesales", dt.datetime(2026, 7, 5), 500.0, 500.0, 0, None, "bundle")], LINES)
    rows = sales_funnel.sales_funnel(activity, leads, calls, lines, SUMMER_2026).where(
        "period = 'current' AND dimension = 'all'").collect()
    got = {r.channel: (r.active_users, r.claim_buyers, r.connect_buyers, r.connect_revenue) for r in rows}
    assert got == {"app": (1, 1, 1, 500.0), "sales": (0, 0, 0, 0.0), "total": (1, 1, 1, 500.0)}


def test_lead_in_buyers_are_told_apart_by_activity(spark):
    req = CampaignRequest.create("lead_in", "2026-07-01", "2026-08-31", 1.0, dt.date(2026, 8, 31),
                                 reservoir_source=("2026-04-01", "2026-06-30"))
    activity = spark.createDataFrame([(20260702, "u1", "app", 0.0, "Grade 1", None, None)], ACTIVITY)
    lines = spark.createDataFrame(
        [(i, f"o{i}", user, "app", when, 50.0, 50.0, 0, kind, category) for i, (user, when, kind, category) in enumerate([
            ("u1", dt.datetime(2026, 5, 1), "reservoir", "retail"), ("u2", dt.datetime(2026, 5, 1), "reservoir", "retail"),
            ("u3", dt.datetime(2026, 5, 1), "reservoir", "retail"), ("u2", dt.datetime(2026, 7, 9), None, "bundle")])], LINES)
    row = cohort_conversion.upgrades_by_activity(lines, activity, req).where("period = 'current' AND channel = 'app'").first()
    assert row[2:] == (1, 2, 0, 1, 0.0, 0.5)


def test_values_that_are_no_numbers_become_null(spark):
    rows = spark.createDataFrame([(1.5,), (float("nan"),), (float("-inf"),), (None,)], "x double")
    assert [r[0] for r in rows.select(finite_or_null("x")).collect()] == [1.5, None, None, None]
