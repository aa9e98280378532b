import datetime as dt

import pytest

from cohortica.plans import effort
from tests.compare import assert_same_rows

CASES = [
    (effort.effort_summary_job, effort.EFFORT_SUMMARY_SQL, False),
    (effort.effort_score_job, effort.EFFORT_SCORE_SQL, False),
    (effort.rank_salespeople_job, effort.RANK_SALESPEOPLE_SQL, True),
    (effort.effort_heatmap_job, effort.EFFORT_HEATMAP_SQL, False),
    (effort.effort_trend_job, effort.EFFORT_TREND_SQL, False),
    (effort.effort_kpi_change_job, effort.EFFORT_KPI_CHANGE_SQL, False),
    (effort.effort_distribution_job, effort.EFFORT_DISTRIBUTION_SQL, False),
    (effort.user_drilldown_job, effort.USER_DRILLDOWN_SQL, True),
    (effort.high_value_unreached_job, effort.HIGH_VALUE_UNREACHED_SQL, False),
    (effort.connected_without_followup_job, effort.CONNECTED_WITHOUT_FOLLOWUP_SQL, False),
    (effort.low_effective_depth_job, effort.LOW_EFFECTIVE_DEPTH_SQL, False),
    (effort.single_stage_concentration_job, effort.SINGLE_STAGE_CONCENTRATION_SQL, False),
    (effort.share_drop_job, effort.SHARE_DROP_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql, ordered):
    assert_same_rows(job(spark, root), duck, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_duck, odd_root, job, sql, ordered):
    assert_same_rows(job(spark, odd_root), odd_duck, sql, ordered=ordered)


SCHEMA = ("day date, team_id string, salesperson_id string, user_id string, stage string, grade string, "
          "user_layer string, clue_receipts int, outbound_calls int, connected_calls int, wecom_interactions int, "
          "followed_up int, call_minutes double")


def _fact(day, sp, user, stage, layer, calls, connected, followed=0, minutes=0.0, leads=0, msgs=0):
    return (dt.date(2026, 8, day), "t1", sp, user, stage, "g", layer, leads, calls, connected, msgs, followed, minutes)


def test_score_half_of_greatest_is_50(spark):
    rows = [
        _fact(1, "a", "u1", "high", "new", 4, 2, minutes=10.0, leads=2, msgs=2),
        _fact(1, "a", "u2", "high", "new", 0, 1, minutes=0.0),
        _fact(1, "b", "u1", "high", "new", 2, 1, minutes=5.0, leads=1, msgs=1),
    ]
    facts = spark.createDataFrame(rows, SCHEMA)
    got = {r.salesperson_id: r.score for r in effort.effort_score(effort.effort_summary(facts)).collect()}
    assert got == {"a": 100, "b": 50}


def test_alerts_and_repeats(spark):
    rows = [
        _fact(2, "a", "u1 ", "high", "high_value", 1, 0),
        _fact(2, "a", "u1 ", "high", "high_value", 1, 0),  # an exact repeat counts once
        _fact(3, "a", "u1", "high", "new", 3, 1, followed=0),
    ]
    facts = spark.createDataFrame(rows, SCHEMA)
    assert effort.row_alerts(facts, "high_value_unreached").count() == 1
    assert effort.row_alerts(facts, "low_effective_depth").count() == 1
    assert effort.row_alerts(facts, "connected_without_followup").count() == 1
    (user,) = effort.user_drilldown(facts).collect()
    assert user.user_id == "u1" and user.outbound_calls == 4
    assert user.alerts == ["connected_without_followup", "high_value_unreached", "low_effective_depth"]


def test_share_drop_counts_absent_stage_as_zero(spark):
    rows = [_fact(1, "a", "u1", "high", "new", 4, 0), _fact(2, "a", "u2", "middle", "new", 2, 0)]
    (row,) = effort.share_drop(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (row.stage, row.earlier_share, row.latest_share) == ("high", 1.0, 0.0)


def test_slice_facts_and_layer_distribution(spark):
    rows = [
        _fact(1, "a", "u1", "high", "new", 3, 1),
        _fact(2, "a", "u2", "middle", "renewal", 1, 0),
        _fact(3, "b", "u3", "high", "new", 2, 0),
    ]
    facts = spark.createDataFrame(rows, SCHEMA)
    assert effort.slice_facts(facts, start=dt.date(2026, 8, 2), salesperson_id="all").count() == 2
    assert effort.slice_facts(facts, stage=["high"], salesperson_id=["a"]).count() == 1
    dist = {(r.salesperson_id, r.user_layer): r.share for r in effort.effort_distribution(facts, "user_layer").collect()}
    assert dist[("a", "new")] == 0.75 and dist[("a", "high_value")] == 0.0 and len(dist) == 8
    found = effort.user_drilldown(facts, search="U2").collect()
    assert [r.user_id for r in found] == ["u2"]


def test_kpi_change_compares_the_last_seven_data_days_with_the_seven_before(spark):
    rows = []
    for d in range(1, 15):  # days 1..14 of August: 1-7 previous, 8-14 current
        calls = 10 if d <= 7 else 11
        rows.append(_fact(d, "a", "u1", "high", "new", calls, 1 if d <= 7 else 0, followed=1, minutes=2.0))
    facts = spark.createDataFrame(rows, SCHEMA)
    got = {r.kpi: r for r in effort.effort_kpi_change(facts, dt.date(2026, 8, 31)).collect()}
    assert (got["outbound_calls"].current, got["outbound_calls"].previous) == (77.0, 70.0)
    assert got["outbound_calls"].direction == "up" and abs(got["outbound_calls"].change - 0.1) < 1e-12
    assert got["call_minutes"].direction == "flat"
    assert got["connected_calls"].direction == "down" and got["connected_calls"].current == 0.0
    # reached users is 0 in the current days, so the follow-up rate there is 0; the previous base is not 0
    assert got["followup_rate"].current == 0.0 and got["followup_rate"].previous == 1.0
