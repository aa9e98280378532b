"""Joins in time against all pairs, with a user who has a third of all rows. All rows are made up."""

import datetime as dt
import random

import pytest

from cohortica.operators.timeline import first_after, within_intervals
from cohortica.plans import journeys
from tests.compare import assert_same_rows

START = dt.datetime(2025, 3, 1)


def moments(seed, count):
    """Users and times with many ties, gaps of weeks, and nulls."""
    rng = random.Random(seed)
    out = []
    for number in range(count):
        user = "hot" if number % 3 == 0 else rng.choice(["a", "b", "c", None])
        time = START + dt.timedelta(days=rng.choice([0, 0, 1, 30, 31, 90]), hours=rng.randrange(24))
        out.append((user, None if rng.random() < 0.05 else time, number))
    return out


@pytest.mark.parametrize("days", [1, 40])
def test_first_event_after_a_moment(spark, days):
    rows, events = moments(1, 600), moments(2, 500) + [("only_events", START, 1000)]
    found = first_after(spark.createDataFrame(rows, "user string, time timestamp_ntz, id int"),
                        spark.createDataFrame(events, "user string, at timestamp_ntz, event int"),
                        "user", "time", "at", "event", "next", days).collect()
    for r in found:
        later = [(at, event) for user, at, event in events if r.time and at and user == r.user and at > r.time]
        assert (r.next and tuple(r.next)) == (min(later) if later and r.user else None), r
    assert sorted(r.id for r in found) == list(range(600))


@pytest.mark.parametrize("days", [1, 40])
def test_intervals_that_hold_a_moment(spark, days):
    rng = random.Random(3)
    rows = moments(4, 600)
    intervals = [(user, start, rng.choice([None, start and start + dt.timedelta(hours=rng.randrange(-5, 900))]), number)
                 for user, start, number in moments(5, 200)]
    found = within_intervals(spark.createDataFrame(rows, "user string, time timestamp_ntz, id int"),
                             spark.createDataFrame(intervals, "user string, start timestamp_ntz, until timestamp_ntz, n int"),
                             "user", "time", "start", "until", "held", days).collect()
    want = []
    for user, time, number in rows:
        held = [n for u, start, end, n in intervals if user and u == user and time and start and start <= time
                and (end is None or time < end)]
        want += [(number, n) for n in held or [-1]]
    assert sorted((r.id, r.held.n if r.held else -1) for r in found) == sorted(want)


CASES = [(journeys.contact_journeys_job, journeys.CONTACT_JOURNEYS_SQL),
         (journeys.served_events_job, journeys.SERVED_EVENTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_journeys_equal_listing_all_pairs(spark, root, duck, odd_root, odd_duck, job, sql):
    assert_same_rows(job(spark, root), duck, sql)
    assert_same_rows(job(spark, odd_root), odd_duck, sql)


def test_events_and_amounts_are_credited_once(spark, root):
    served = journeys.served_events_job(spark, root)
    orders = spark.read.parquet(f"{root}/crm_orders.parquet").where(
        "status = 'paid' AND NOT is_test AND trim(user_id) != ''").selectExpr("count(*)", "round(sum(amount), 2)").first()
    assert served.where("event_type = 'order'").selectExpr("count(*)", "round(sum(amount), 2)").first() == orders
    assert served.groupBy("event_type", "event_id").count().where("count > 1").isEmpty()
