import datetime as dt
import re

from pyspark.sql import functions as F

from cohortica.config import CampaignRequest
from cohortica.plans.review import active_efficiency, cohort_conversion, common, overview, segments
from tests.compare import rows_of_spark

REQ = CampaignRequest.create("summer", "2026-07-01", "2026-08-31", 1000, dt.date(2026, 8, 31))


def made_up_tables(spark):
    """A few users with activity and orders in both channels and years, some rows twice."""
    lines, activity = [], []
    for n in range(40):
        user, year, app = f" u{n % 9} " if n % 2 else f"u{n % 9}", 2026 - n // 9 % 2, n % 4 < 2
        channel = "app" if app else ("telesales" if n % 5 else None)
        lines.append((n, f"o{n // 2}", user, channel, dt.datetime(year, 7, 1 + n % 28), 10.5 * n, 39.0 * (1 + n % 14), 0,
                      "bundle" if n % 3 else "retail", "retail/early_series", ["tele_north"]))
        activity.append((year * 10000 + 801 + n % 28, user, channel, f"Grade {1 + n % 12}",
                         ("high_value", "new", "renewal")[n % 3], ("other_bundle", "plain")[n % 2], 5.25 * (n % 6)))
    lines = spark.createDataFrame(
        lines + lines[:7], "line_id long, order_id string, user_id string, channel_attr string, paid_time timestamp_ntz, "
        "line_amount double, list_price double, is_test_user short, category_l1 string, category_l2 string, "
        "team_names array<string>")
    activity = spark.createDataFrame(
        activity + activity[:7], "day int, user_id string, channel_attr string, grade_name string, pay_status_day string, "
        "strategy_tag_month string, paid_amount double")
    return lines, activity


def test_prepared_tables_give_the_same_results_and_are_not_shuffled_by_user_again(spark):
    lines, activity = made_up_tables(spark)
    users = common.prepared_activity(activity, REQ).persist()
    valid = common.prepared_lines(lines, REQ).persist()
    assert users.count() > 9 and valid.count() > 20
    try:
        for build, raw, prepared in [
            (overview.overview, [lines], [valid]), (overview.service_revenue, [lines], [valid]),
            (active_efficiency.active_efficiency, [activity], [users]),
            (segments.user_segments, [activity, lines], [users, valid]),
            (segments.product_structure, [activity, lines], [users, valid]),
        ]:
            result = build(*prepared, REQ)
            assert sorted(rows_of_spark(build(*raw, REQ)), key=str) == sorted(rows_of_spark(result), key=str)
            plan = result._jdf.queryExecution().executedPlan().toString()
            assert not re.search(r"hashpartitioning\([^)]*\buid#.*ENSURE_REQUIREMENTS", plan), build.__name__
    finally:
        users.unpersist()
        valid.unpersist()


def test_overview_counts_an_order_of_both_channels_once_in_total(spark):
    at = dt.datetime(2026, 7, 5)
    lines = spark.createDataFrame(
        [(1, "o1", "u1", "app", at, 10.0, 50.0, 0), (2, "o1", "u1", "telesales", at, 5.0, 50.0, 0),
         (3, "o2", "u2", "app", at, 1.0, 50.0, 0)],
        "line_id long, order_id string, user_id string, channel_attr string, paid_time timestamp_ntz, "
        "line_amount double, list_price double, is_test_user short")
    assert {tuple(r) for r in overview.overview(lines, REQ).collect()} == {
        ("current", "app", 11.0, 2, 2), ("current", "sales", 5.0, 1, 1), ("current", "total", 16.0, 2, 2)}


def joins_of(df) -> list[str]:
    """The joins of a plan, from the last to the first."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if re.match(r"[ :+-]*Join ", line)]


def test_only_orders_of_the_cohort_are_compared_with_its_source_orders(spark):
    lines, _ = made_up_tables(spark)
    valid = common.prepared_lines(lines, REQ)
    src = valid.where("order_id < 'o2'")
    anchors = valid.groupBy("period", "uid").agg(F.min("paid_time").alias("anchor"), F.max("channel").alias("cohort_channel"))
    later = cohort_conversion.later_lines(valid, REQ, anchors, src, strict=False)
    by_order, by_user = joins_of(later)
    assert "order_id" in by_order and "order_id" not in by_user
    source = {(r.period, r.order_id) for r in src.collect()}
    cohort = {(r.period, r.uid) for r in anchors.collect()}
    expected = [r for r in valid.where("channel IS NOT NULL").collect()
                if (r.period, r.uid) in cohort and (r.period, r.order_id) not in source]
    assert source and expected and later.count() == len(expected)


def test_purchases_per_product_are_added_up_once_for_values_and_shares(spark):
    lines, activity = made_up_tables(spark)
    result = segments.product_structure(common.prepared_activity(activity, REQ), common.prepared_lines(lines, REQ), REQ)
    assert result._jdf.queryExecution().optimizedPlan().toString().count("Generate explode(array_union") == 1
    row = result.where("dimension = 'product' AND product = 'all' AND channel = 'total' AND period = 'current'").first()
    assert row.orders > 0 and row.order_share == row.buyer_share == row.revenue_share == 1
