"""The log of all review runs, definitions of their time, and runs that follow the source files."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from cohortica.plans.review import history, pack


def test_the_log_of_runs_only_grows(spark, tmp_path):
    log = str(tmp_path / "log")
    runs = [[("overview", "success", 5), ("deposit", "success", 3)], [("overview", "failed", 0), ("deposit", "not_applicable", 0)],
            [("overview", "success", 6)]]
    requests = (pack.REVIEW_REQUEST, history.JANUARY_REQUEST, pack.REVIEW_REQUEST)
    for number, (statuses, req) in enumerate(zip(runs, requests, strict=True), 1):
        assert history.record_run(spark.createDataFrame(statuses, pack.STATUS_SCHEMA), f"s{number}", req, log) == number
    found = {(r.run, r.module): tuple(r)[3:] for r in history.run_history(spark, log).collect()}
    assert found == {
        (1, "overview"): (dt.date(2026, 8, 31), "success", None, 5, None),
        (1, "deposit"): (dt.date(2026, 8, 31), "success", None, 3, None),
        (2, "overview"): (dt.date(2026, 1, 31), "failed", "success", 0, -5),
        (2, "deposit"): (dt.date(2026, 1, 31), "not_applicable", "success", 0, -3),
        (3, "overview"): (dt.date(2026, 8, 31), "success", "failed", 6, 6)}


def test_rows_show_the_definition_of_their_time(spark, tmp_path):
    target = str(tmp_path / "definitions")
    schema = "module string, metric string, definition string, sources array<string>"
    january, march = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1)
    same = ("overview", "orders", "distinct orders", ["a"])
    for at, text in ((january, "old"), (dt.datetime(2026, 2, 1), "old"), (march, "new")):
        history.publish_definitions(spark.createDataFrame([("overview", "revenue", text, ["a"]), same], schema), target, at)
    assert spark.read.parquet(target).count() == 3  # only changes are added
    rows = [("overview", m, at) for m in ("revenue", "orders") for at in (dt.datetime(2025, 1, 1), january, march)]
    found = history.with_definitions(spark.createDataFrame(rows, "module string, metric string, updated_at timestamp"), target)
    assert {(r.metric, r.updated_at): r.definition for r in found.collect()} == {
        ("revenue", rows[0][2]): None, ("revenue", january): "old", ("revenue", march): "new",
        ("orders", rows[0][2]): None, ("orders", january): "distinct orders", ("orders", march): "distinct orders"}


def test_checks_see_lines_that_were_added_later(spark, root, tmp_path):
    for table in ("order_lines", "activity_day", "leads", "calls", "org_units"):
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copy(f"{root}/{table}.parquet", tmp_path / f"{table}.parquet" / "part-0.parquet")

    def orders():
        routed = pack.route_sections_job(spark, str(tmp_path))
        return routed.where("section = 'headline' AND metric = 'orders'").first().current_value

    before = orders()
    assert pack.saved_run(spark, str(tmp_path)) == pack.saved_run(spark, str(tmp_path))
    lines = spark.read.parquet(f"{root}/order_lines.parquet").where(
        "paid_time >= '2026-07-01' AND paid_time < '2026-09-01' AND list_price >= 39 AND is_test_user = 0"
        " AND channel_attr = 'app' AND trim(user_id) != ''")
    late = lines.limit(1).withColumns({"order_id": F.lit("late"), "line_id": F.lit(-1).cast("long")})
    late.write.mode("append").parquet(str(tmp_path / "order_lines.parquet"))
    assert orders() == before + 1
