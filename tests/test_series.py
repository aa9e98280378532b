import datetime as dt

from cohortica.operators.series import carry_forward, running_with_resets


def test_running_sum_restarts_at_supplied_values(spark):
    d = dt.date(2026, 7, 1)
    rows = [(d, 1.0, None), (d + dt.timedelta(1), 2.0, 0.0), (d + dt.timedelta(2), 3.0, 100.0),
            (d + dt.timedelta(3), 4.0, None), (d + dt.timedelta(4), 5.0, 0.0)]
    df = spark.createDataFrame(rows, "day date, v double, s double")
    got = [r.c for r in running_with_resets(df, "v", "s", "day", "c").orderBy("day").collect()]
    assert got == [1.0, 3.0, 100.0, 104.0, 109.0]


def test_carry_forward_treats_zero_as_missing(spark):
    d = dt.date(2026, 7, 1)
    df = spark.createDataFrame([(d, 0.0), (d + dt.timedelta(1), 5.0), (d + dt.timedelta(2), 0.0)], "day date, x double")
    assert [r.x for r in carry_forward(df, ["x"], "day").orderBy("day").collect()] == [0.0, 5.0, 5.0]
