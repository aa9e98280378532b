import datetime as dt

from cohortica.streaming.live_revenue import live_daily_revenue, run_live_daily_revenue

SCHEMA = ("line_id bigint, order_id string, channel_attr string, paid_time timestamp_ntz, line_amount double, "
          "loaded_at timestamp_ntz")


def _run(spark, landing, state):
    for q in run_live_daily_revenue(spark, landing, spark.createDataFrame([], SCHEMA).schema, state):
        q.awaitTermination()
    return {r.day: (r.revenue, r.orders, r.lines) for r in live_daily_revenue(spark, state).collect()}


def test_late_and_repeated_lines_count_once_on_their_paid_day(spark, tmp_path):
    ts = dt.datetime
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first = [(1, "o1", "app", ts(2026, 7, 1, 9), 10.0, ts(2026, 7, 2)),
             (2, "o1", "app", ts(2026, 7, 1, 9), 5.0, ts(2026, 7, 2)),
             (3, "o2", "telesales", ts(2026, 7, 1, 10), 7.0, ts(2026, 7, 2))]
    spark.createDataFrame(first, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    assert _run(spark, landing, state) == {dt.date(2026, 7, 1): (15.0, 1, 2)}
    # a late line of the same day, an exact repeat of a counted line, and a line without paid time
    later = [(4, "o3", "app", ts(2026, 7, 1, 11), 1.5, ts(2026, 8, 5)),
             (1, "o1", "app", ts(2026, 7, 1, 9), 10.0, ts(2026, 7, 2)),
             (5, "o4", "app", None, 3.0, ts(2026, 8, 5))]
    spark.createDataFrame(later, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    assert _run(spark, landing, state) == {dt.date(2026, 7, 1): (16.5, 2, 3)}
    # resuming with nothing new changes nothing
    assert _run(spark, landing, state) == {dt.date(2026, 7, 1): (16.5, 2, 3)}


def test_a_line_three_months_late_still_reaches_its_day(spark, tmp_path):
    ts = dt.datetime
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for row in [(1, "o1", "app", ts(2026, 7, 1, 9), 10.0, ts(2026, 7, 2)),
                (2, "o2", "app", ts(2026, 9, 29, 9), 4.0, ts(2026, 9, 29)),
                (3, "o3", "app", ts(2026, 7, 1, 9), 1.0, ts(2026, 9, 29)),
                (1, "o1", "app", ts(2026, 7, 1, 9), 10.0, ts(2026, 7, 2))]:
        spark.createDataFrame([row], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        days = _run(spark, landing, state)
    assert days == {dt.date(2026, 7, 1): (11.0, 2, 2), dt.date(2026, 9, 29): (4.0, 1, 1)}
