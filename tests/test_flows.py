import datetime as dt

import pytest

from cohortica.plans import flows
from tests.compare import assert_same_rows

CASES = [
    (flows.month_end_states_job, flows.MONTH_END_STATES_SQL),
    (flows.flow_cohorts_job, flows.FLOW_COHORTS_SQL),
    (flows.cohort_links_job, flows.COHORT_LINKS_SQL),
    (flows.state_distribution_job, flows.STATE_DISTRIBUTION_SQL),
    (flows.largest_transitions_job, flows.LARGEST_TRANSITIONS_SQL),
    (flows.check_flow_states_job, flows.CHECK_FLOW_STATES_SQL),
    (flows.check_flow_conservation_job, flows.CHECK_FLOW_CONSERVATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same_rows(job(spark, odd_root), odd_duck, sql)


def test_month_end_boundaries_and_paid_absorbs(spark):
    ts = dt.datetime
    regs = spark.createDataFrame(
        [("u1 ", ts(2025, 1, 5), "ios")], "user_id string, regist_time timestamp_ntz, platform string")
    org = spark.createDataFrame([(7, "Team A ")], "unit_id bigint, name string")
    intervals = spark.createDataFrame(
        [(1, "u1", 7, ts(2025, 1, 10), ts(2025, 2, 28, 23, 59, 59), None)],
        "interval_id bigint, user_id string, team_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
        "deleted_at timestamp_ntz")
    lines = spark.createDataFrame(
        [("u1", "paid", 0, ts(2025, 3, 2))], "user_id string, status string, is_test_user int, paid_time timestamp_ntz")
    states = flows.month_end_states(regs, intervals, org, lines)
    got = {r.month.month: (r.team, r.paid) for r in states.collect()}
    # an interval that ends exactly at the month end no longer serves then
    assert got[1] == ("Team A", False) and got[2] == (None, False) and got[3] == (None, True)
    links = flows.cohort_links(states, flows.flow_cohorts(states, regs))
    edges = {(r.source_month, r.source_state, r.target_state) for r in links.collect()}
    assert edges == {(None, "cohort", "Team A"), ("2025-01", "Team A", "no_service"), ("2025-02", "no_service", "paid")}


def test_baseline_needs_an_unpaid_served_user_registered_earlier(spark):
    ts = dt.datetime
    regs = spark.createDataFrame(
        [("old1", ts(2024, 5, 1), "ios"), ("old2", ts(2024, 6, 1), "ios"), ("new1", ts(2025, 3, 3), "ios"),
         ("late", ts(2026, 1, 2), "ios")], "user_id string, regist_time timestamp_ntz, platform string")
    org = spark.createDataFrame([(7, "T")], "unit_id bigint, name string")
    intervals = spark.createDataFrame(
        [(1, "old1", 7, ts(2024, 12, 1), None, None), (2, "old2", 7, ts(2024, 12, 1), None, ts(2025, 1, 5))],
        "interval_id bigint, user_id string, team_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
        "deleted_at timestamp_ntz")
    lines = spark.createDataFrame([], "user_id string, status string, is_test_user int, paid_time timestamp_ntz")
    states = flows.month_end_states(regs, intervals, org, lines)
    cohorts = {r.user_id: (r.cohort, r.cohort_size) for r in flows.flow_cohorts(states, regs).collect()}
    # old2's only interval is soft-deleted, and a 2026 registration has no cohort
    assert cohorts == {"old1": ("baseline", 1), "new1": ("2025-03", 1)}
    assert states.where("user_id = 'new1'").count() == 10
