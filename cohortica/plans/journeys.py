"""What happened to users in time: the steps after a messenger contact, and who served them when.

``contact_journeys`` follows each contact to its first lead, and from there to the first connected call and the first
payment. ``served_events`` credits calls and telesales orders to the team that served the user at that moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.functions.dates import month_of
from cohortica.functions.ids import clean_id
from cohortica.operators.timeline import first_after, within_intervals
from cohortica.plans.funnels import paid_crm, valid_adds
from cohortica.sources.tables import Tables


def seconds_between(start: str, end: str) -> Column:
    """Whole seconds from one wall-clock time to a later one; null where either is missing."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("bigint")


def contact_journeys(log: DataFrame, leads: DataFrame, calls: DataFrame, crm: DataFrame) -> DataFrame:
    """Each contact's first add of a month with the first lead after it, and the first call and payment after that.

    Waiting times are whole seconds. Steps that never came are null, and one event may follow several contacts.
    """
    contact = ["external_user_id", "worker_id", "channel_id", "uid"]
    adds = valid_adds(log).groupBy(*contact, month_of("created_at").alias("month")).agg(
        F.min("created_at").alias("add_time")).drop("month")
    leads = leads.select(clean_id("user_id").alias("uid"), "lead_id", "created_at")
    connected = calls.where("is_connect = 1").select(clean_id("user_id").alias("uid"), "action_id", "call_created_at")

    steps = first_after(adds, leads, "uid", "add_time", "created_at", "lead_id", "lead")
    steps = steps.select(*contact, "add_time", "lead.lead_id", F.col("lead.created_at").alias("lead_time"))
    steps = first_after(steps, connected, "uid", "lead_time", "call_created_at", "action_id", "call")
    steps = first_after(steps, paid_crm(crm), "uid", "lead_time", "pay_time", "order_id", "paid").withColumns(
        {"call_time": F.col("call.call_created_at"), "paid_time": F.col("paid.pay_time")})
    same_day = F.coalesce(F.to_date("lead_time") == F.to_date("add_time"), F.lit(False))
    return steps.select(
        "external_user_id", "worker_id", "channel_id", F.col("uid").alias("user_id"), "add_time", "lead_id", "lead_time",
        same_day.alias("same_day"), seconds_between("add_time", "lead_time").alias("lead_wait"),
        F.col("call.action_id").alias("call_id"), "call_time",
        seconds_between("lead_time", "call_time").alias("call_wait"), "paid.order_id", "paid_time", "paid.amount",
        seconds_between("lead_time", "paid_time").alias("paid_wait"))


def served_events(calls: DataFrame, crm: DataFrame, intervals: DataFrame, org: DataFrame) -> DataFrame:
    """Each call and paid telesales order once, with the team that served the user at that moment.

    ``serving_teams`` tells gaps (0) and overlaps (2 or more). Of several teams that with the greatest name is named.
    """
    called = calls.select(F.lit("call").alias("event_type"), F.col("action_id").alias("event_id"),
                          clean_id("user_id").alias("user_id"), F.col("call_created_at").alias("event_time"),
                          F.lit(None).cast("double").alias("amount")).where("user_id IS NOT NULL").distinct()
    ordered = paid_crm(crm).select(F.lit("order").alias("event_type"), F.col("order_id").alias("event_id"),
                                   F.col("uid").alias("user_id"), F.col("pay_time").alias("event_time"), "amount")
    teams = org.select(F.col("unit_id").alias("team_id"), F.trim("name").alias("name"))
    service = intervals.where("deleted_at IS NULL").select(
        clean_id("user_id").alias("user_id"), "team_id", "start_time", "end_time").join(teams, "team_id", "left")

    events = called.unionByName(ordered.distinct())
    served = within_intervals(events, service, "user_id", "event_time", "start_time", "end_time", "service")
    named = F.when(F.col("service.name").isNotNull(), F.struct("service.name", (-F.col("service.team_id")).alias("id")))
    return served.groupBy(*events.columns).agg(
        F.size(F.collect_set("service.team_id")).cast("bigint").alias("serving_teams"), F.max(named).alias("_team")
    ).select(*events.columns, "serving_teams", (-F.col("_team.id")).alias("team_id"), F.col("_team.name").alias("team"))


def contact_journeys_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return contact_journeys(t.contact_log, t.leads, t.calls, t.crm_orders)


def served_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return served_events(t.calls, t.crm_orders, t.service_intervals, t.org_units)


# Reference SQL (DuckDB): every later event of the user is listed, and the first one taken.
CONTACT_JOURNEYS_SQL = """
WITH adds AS (
  SELECT external_user_id, worker_id, channel_id, trim(user_id) AS uid, min(created_at) AS add_time FROM contact_log
  WHERE change_type = 'add' AND source = 1 AND length(trim(user_id)) = 24
    AND trim(user_id) <> '000000000000000000000001'
  GROUP BY 1, 2, 3, 4, date_trunc('month', created_at)),
a AS (
  SELECT adds.*, min(struct_pack(t := l.created_at, id := l.lead_id)) AS lead
  FROM adds LEFT JOIN leads l ON trim(l.user_id) = uid AND l.created_at > add_time GROUP BY ALL),
b AS (
  SELECT a.*, min(struct_pack(t := c.call_created_at, id := c.action_id)) AS call
  FROM a LEFT JOIN calls c ON trim(c.user_id) = uid AND c.call_created_at > lead.t AND c.is_connect = 1 GROUP BY ALL),
p AS (
  SELECT b.*, min(CASE WHEN o.order_id IS NOT NULL
                       THEN struct_pack(t := o.pay_time, id := o.order_id, amount := o.amount) END) AS paid
  FROM b LEFT JOIN crm_orders o ON trim(o.user_id) = uid AND o.pay_time > lead.t AND o.status = 'paid' AND NOT o.is_test
  GROUP BY ALL)
SELECT external_user_id, worker_id, channel_id, uid, add_time, lead.id, lead.t,
       coalesce(lead.t < date_trunc('day', add_time) + INTERVAL 1 DAY, false),
       CAST(floor(epoch(lead.t - add_time)) AS BIGINT), call.id, call.t, CAST(floor(epoch(call.t - lead.t)) AS BIGINT),
       paid.id, paid.t, paid.amount, CAST(floor(epoch(paid.t - lead.t)) AS BIGINT)
FROM p
"""

SERVED_EVENTS_SQL = """
WITH e AS (
  SELECT DISTINCT 'call' AS event_type, action_id AS event_id, nullif(trim(user_id), '') AS uid,
         call_created_at AS event_time, CAST(NULL AS DOUBLE) AS amount FROM calls
  UNION ALL
  SELECT DISTINCT 'order', order_id, nullif(trim(user_id), ''), pay_time, amount FROM crm_orders
  WHERE status = 'paid' AND NOT is_test),
s AS (
  SELECT e.*, i.team_id, trim(o.name) AS team
  FROM e LEFT JOIN service_intervals i ON trim(i.user_id) = uid AND i.deleted_at IS NULL AND i.start_time <= event_time
       AND (i.end_time IS NULL OR i.end_time > event_time)
  LEFT JOIN org_units o ON o.unit_id = i.team_id
  WHERE uid IS NOT NULL),
g AS (SELECT event_type, event_id, uid, event_time, amount, count(DISTINCT team_id) AS teams, max(team) AS team
      FROM s GROUP BY ALL)
SELECT event_type, event_id, uid, event_time, amount, teams,
       (SELECT min(s.team_id) FROM s WHERE s.event_type = g.event_type AND s.event_id = g.event_id AND s.team = g.team),
       team
FROM g
"""
