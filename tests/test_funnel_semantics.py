"""Hand-built rows (made up for the test) for the timing rules of the funnels."""

import datetime as dt

from cohortica.config import Window
from cohortica.plans import funnels

TS = dt.datetime
U1, U2, U3 = "a" * 24, "b" * 24, "c" * 24

ACTIVITY = "day int, user_id string, channel_attr string, grade_name string, pay_status_month string, paid_amount double"
LOG = ("external_user_id string, user_id string, change_type string, worker_id bigint, channel_id int, source int, "
       "created_at timestamp_ntz")
LEADS = ("lead_id string, user_id string, wecom_open_id string, worker_id bigint, channel_id int, workplace_id bigint, "
         "regiment_id bigint, created_at timestamp_ntz, expires_at timestamp_ntz, claim_type string, reject_reason string")
CRM = "order_id string, user_id string, status string, pay_time timestamp_ntz, amount double, is_test boolean"


def test_daily_messenger_funnel_timing(spark):
    activity = spark.createDataFrame([(20260701, U1, "app", "Grade 1", "new", 0.0),
                                      (20260701, U3 + " ", "app", "Grade 1", "new", 0.0)], ACTIVITY)
    log = spark.createDataFrame([
        ("e1", U1, "add", 1, 1, 1, TS(2026, 7, 1, 10)),
        ("e1", U1, "add", 1, 1, 1, TS(2026, 7, 1, 10)),   # an exact repeat
        ("e2", U2, "add", 1, 1, 1, TS(2026, 7, 1, 12)),
        ("e3", "000000000000000000000001", "add", 1, 1, 1, TS(2026, 7, 1, 12)),  # the placeholder
        ("e4", U3, "add", 1, 1, 2, TS(2026, 7, 1, 12)),   # another source
    ], LOG)
    leads = spark.createDataFrame([
        ("l1", U1, None, 5, 1, 1, 1, TS(2026, 7, 1, 11), None, "assigned", None),   # after the add: claimed
        ("l2", U2, None, 5, 1, 1, 1, TS(2026, 7, 2, 0, 0, 1), None, "assigned", None),  # after midnight
    ], LEADS)
    crm = spark.createDataFrame([
        ("o1", U1, "paid", TS(2026, 7, 1, 9), 100.0, False),    # before the add
        ("o2", U1, "paid", TS(2026, 7, 20), 50.0, False),       # later: counts
        ("o3", U1, "paid", TS(2026, 7, 21), 70.0, True),        # a test order
    ], CRM)
    out = funnels.contact_funnel_daily(activity, log, leads, crm, Window("2026-07-01", "2026-07-02"))
    got = {r.day.day: (r.active_users, r.added_users, r.added_active, r.claimed_users, r.paid_users, r.paid_amount)
           for r in out.collect()}
    assert got == {1: (2, 2, 1, 1, 1, 50.0), 2: (0, 0, 0, 0, 0, 0.0)}


def test_lead_coverage_overlap_rules(spark):
    activity = spark.createDataFrame([(20260705, U1, "app", None, None, 0.0), (20260705, U2, "app", None, None, 0.0),
                                      (20260705, U3, "app", None, None, 0.0)], ACTIVITY)
    leads = spark.createDataFrame([
        ("l1", U1, None, 5, 1, 1, 1, TS(2026, 6, 1), None, "assigned", None),                # open: covers
        ("l2", U1, None, 6, 1, 1, 1, TS(2026, 6, 2), TS(2026, 7, 1), "assigned", None),      # expires on the start
        ("l3", U2, None, 5, 1, 1, 1, TS(2026, 6, 1), TS(2026, 6, 30), "assigned", None),     # expired before
        ("l4", U3, None, None, 1, 1, 1, TS(2026, 7, 2), None, None, "opted_out"),           # never claimed
    ], LEADS)
    (r,) = funnels.lead_coverage(activity, leads).collect()
    assert (r.active_users, r.covered_users, r.assignments, r.per_user) == (3, 1, 2, 2.0)
