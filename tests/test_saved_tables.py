"""Comparing results without keys, and saved tables of which only parts are replaced. All rows are made up."""

import datetime as dt
import os

from cohortica.operators.multisets import count_changes
from cohortica.plans import effort
from cohortica.plans.saved_report import add_batch, saved_monthly_report
from cohortica.schemas import ORDER_LINES
from cohortica.sources.export import verify_readback
from tests.compare import assert_same_rows


def failures(*args, **kwargs):
    return {r.check_id: r.failures for r in verify_readback(*args, **kwargs).collect()}


def test_amounts_are_compared_to_a_fixed_tolerance(spark):
    a, b, c = (spark.createDataFrame([(1, 1e9 + off), (2, None), (3, float("nan"))], "k int, v double")
               for off in (0, 0.5, 1e-7))
    assert failures(a, a, ["k"]) == failures(a, c, ["k"]) == failures(a, a) == {"columns": 0, "rows": 0, "values": 0}
    assert failures(a, b, ["k"])["values"] == 1 and failures(a, b)["values"] == 2


def test_repeats_of_a_key_are_compared_one_to_one(spark):
    a = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z"), (None, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "y"), (1, "x"), (None, "z"), (None, "z")], "k int, v string")
    assert failures(a, b, ["k"])["values"] == failures(a, b)["values"] == 0
    assert failures(a, a.limit(3), ["k"]) == {"columns": 0, "rows": 1, "values": 1}


def test_a_list_without_keys_is_verified_with_its_repeats(spark, root, tmp_path):
    alerts = effort.effort_alerts_job(spark, root)
    alerts.write.parquet(str(tmp_path / "alerts"))
    saved = spark.read.parquet(str(tmp_path / "alerts"))
    assert failures(alerts, saved)["values"] == 0
    assert failures(alerts, saved.union(saved.limit(1)))["values"] == 1


def test_changes_of_the_alert_list(spark, root, duck, odd_root, odd_duck):
    assert_same_rows(effort.alert_changes_job(spark, root), duck, effort.ALERT_CHANGES_SQL)
    assert_same_rows(effort.alert_changes_job(spark, odd_root), odd_duck, effort.ALERT_CHANGES_SQL)
    facts = spark.read.parquet(f"{root}/effort_facts.parquet")
    first_day = facts.where(facts.day == facts.agg({"day": "min"}).first()[0])
    assert effort.alert_changes(first_day).where("before_count != 0").isEmpty()
    assert count_changes(facts, facts).isEmpty()


def line(number, order, user, paid, amount, price=100.0):
    values = {"line_id": number, "order_id": order, "user_id": user, "paid_time": paid, "line_amount": amount,
              "list_price": price, "is_test_user": 0, "channel_attr": "app", "category_l1": "bundle"}
    return tuple(values.get(name) for name in ORDER_LINES.fieldNames())


def files_by_month(folder):
    return {month: {name for path, _, names in os.walk(folder) if f"month={month}" in path for name in names}
            for month in ("2026-01-01", "2026-02-01")}


def test_a_batch_replaces_only_the_months_it_pays_into(spark, tmp_path):
    january, february = dt.datetime(2026, 1, 5), dt.datetime(2026, 2, 5)
    target = str(tmp_path)

    def add(name, *lines):
        months = add_batch(spark.createDataFrame(list(lines), ORDER_LINES), name, target)
        report = {(r.month.month, r.orders, r.buyers, r.revenue, r.revisions)
                  for r in saved_monthly_report(spark, target).collect()}
        return sorted(m.month for m in months), report

    first = [line(1, "o1", "u1", january, 10.0), line(1, "o1", "u1", january, 10.0), line(2, "o2", "u2", february, 5.0)]
    assert add("a", *first) == ([1, 2], {(1, 1, 1, 10.0, 1), (2, 1, 1, 5.0, 1)})
    before = files_by_month(f"{target}/report/saved")
    late = [line(3, "o1", "u1 ", january, 7.0), line(4, "o3", None, february, 9.0), line(5, "o4", "u4", None, 9.0)]
    want = {(1, 1, 1, 17.0, 2), (2, 1, 1, 5.0, 1)}
    assert add("b", *late) == ([1], want)
    after = files_by_month(f"{target}/report/saved")
    assert after["2026-02-01"] == before["2026-02-01"] and after["2026-01-01"] > before["2026-01-01"]
    assert add("b", *late) == ([1], want)  # a batch that comes again
    assert add("c", line(6, "o5", "u5", january, 9.0, price=1.0)) == ([], want)
