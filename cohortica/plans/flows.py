"""Cohort state flows: who serves a user at each month end, and how cohorts move between states.

A user's state at a month end is 'paid', else the name of the team serving
them, else 'no_service'. Month ends are a fixed list of twelve instants, so
"which intervals serve at which month end" is an ``explode`` of a filtered
literal array per interval, not a range join; every later step works at
user x month grain (at most twelve rows per user) or on the small edge table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from cohortica.functions.ids import clean_id
from cohortica.operators.joins import attach_one_row
from cohortica.sources.tables import Tables

FLOW_YEAR = 2025
PAID, NO_SERVICE, ENTRY = "paid", "no_service", "cohort"
BASELINE = "baseline"


def month_end_instants(year: int) -> list[dt.datetime]:
    """The last second of every month end of ``year``."""
    out = []
    for m in range(1, 13):
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append(dt.datetime.combine(nxt - dt.timedelta(days=1), dt.time(23, 59, 59)))
    return out


def _instants(year: int) -> Column:
    return F.array(*[F.lit(t).cast("timestamp_ntz") for t in month_end_instants(year)])


def month_end_states(regs: DataFrame, intervals: DataFrame, org: DataFrame, lines: DataFrame,
                     year: int = FLOW_YEAR) -> DataFrame:
    """Per registered user and month end of ``year`` from their registration on: serving team and paid flag."""
    users = regs.select(clean_id("user_id").alias("uid"), "regist_time").where(F.col("uid").isNotNull()).groupBy(
        "uid").agg(F.min("regist_time").alias("regist_time"))
    user_months = users.select(
        "uid", F.explode(F.filter(_instants(year), lambda t: t >= F.col("regist_time"))).alias("t")
    )
    names = org.select(F.col("unit_id").alias("team_id"), F.trim("name").alias("name"))
    serving = (
        intervals.where(F.col("deleted_at").isNull())
        .select(clean_id("user_id").alias("uid"), "team_id", "start_time", "end_time")
        .where(F.col("uid").isNotNull())
        .select("uid", "team_id", F.explode(F.filter(
            _instants(year),
            lambda t: (F.col("start_time") <= t) & (F.col("end_time").isNull() | (t < F.col("end_time"))),
        )).alias("t"))
        .join(names, "team_id", "left")
        .groupBy("uid", "t").agg(F.max("name").alias("team"), F.count("*").cast("int").alias("team_count"))
    )
    first_paid = (
        lines.where((F.col("status") == "paid") & (F.col("is_test_user") == 0) & F.col("paid_time").isNotNull())
        .select(clean_id("user_id").alias("uid"), "paid_time").where(F.col("uid").isNotNull())
        .groupBy("uid").agg(F.min("paid_time").alias("first_paid"))
    )
    out = user_months.join(serving, ["uid", "t"], "left").join(first_paid, "uid", "left")
    return out.select(
        F.col("uid").alias("user_id"),
        F.trunc(F.to_date("t"), "month").alias("month"),
        "team",
        F.coalesce("team_count", F.lit(0)).cast("int").alias("team_count"),
        F.coalesce(F.col("first_paid") <= F.col("t"), F.lit(False)).alias("paid"),
    )


def _first_regist(regs: DataFrame) -> DataFrame:
    return regs.select(clean_id("user_id").alias("user_id"), "regist_time").where(
        F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("regist_time").alias("regist_time"))


def flow_cohorts(states: DataFrame, regs: DataFrame, year: int = FLOW_YEAR) -> DataFrame:
    """Registration-month cohorts of ``year`` and a baseline of earlier users unpaid and served in January."""
    first = _first_regist(regs)
    start = dt.datetime(year, 1, 1)
    end = dt.datetime(year + 1, 1, 1)
    reg_year = F.col("regist_time") >= F.lit(start).cast("timestamp_ntz")
    reg_in = reg_year & (F.col("regist_time") < F.lit(end).cast("timestamp_ntz"))
    new = first.where(reg_in).select("user_id", F.date_format("regist_time", "yyyy-MM").alias("cohort"))
    january = states.where(
        (F.col("month") == F.lit(dt.date(year, 1, 1))) & ~F.col("paid") & F.col("team").isNotNull()
    ).select("user_id")
    baseline = first.where(~reg_year).join(january, "user_id", "left_semi").select(
        "user_id", F.lit(BASELINE).alias("cohort"))
    cohorts = new.unionByName(baseline)
    sizes = cohorts.groupBy("cohort").agg(F.count("*").cast("bigint").alias("cohort_size"))
    return cohorts.join(F.broadcast(sizes), "cohort").select("user_id", "cohort", "cohort_size")


def fmt(c) -> Column:
    """A month as 'YYYY-MM'."""
    return F.date_format(c, "yyyy-MM")


def _state() -> Column:
    return F.when(F.col("paid"), F.lit(PAID)).when(F.col("team").isNotNull(), F.col("team")).otherwise(
        F.lit(NO_SERVICE))


def cohort_links(states: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Entry edges and adjacent-month edges per cohort, stopping at the first paid month."""
    df = states.join(cohorts, "user_id").select("user_id", "cohort", "cohort_size", "month", _state().alias("state"))
    by_user = W.partitionBy("user_id")
    # At most twelve rows per user, so these windows never hold more than a year of one user.
    df = df.withColumn("_first_paid", F.min(F.when(F.col("state") == PAID, F.col("month"))).over(by_user))
    df = df.where(F.col("_first_paid").isNull() | (F.col("month") <= F.col("_first_paid")))
    ordered = by_user.orderBy("month")
    df = (df.withColumn("_first", F.min("month").over(by_user))
          .withColumn("_next_month", F.lead("month").over(ordered))
          .withColumn("_next_state", F.lead("state").over(ordered)))
    entry = df.where(F.col("month") == F.col("_first")).select(
        "user_id", "cohort", "cohort_size", F.lit(None).cast("string").alias("source_month"),
        F.lit(ENTRY).alias("source_state"), fmt("month").alias("target_month"), F.col("state").alias("target_state"),
    )
    step = df.where(F.col("_next_month") == F.add_months("month", 1)).select(
        "user_id", "cohort", "cohort_size", fmt("month").alias("source_month"), F.col("state").alias("source_state"),
        fmt("_next_month").alias("target_month"), F.col("_next_state").alias("target_state"),
    )
    edges = entry.unionByName(step)
    keys = ["cohort", "source_month", "source_state", "target_month", "target_state"]
    # A user has one row per month, so each user appears at most once on an edge.
    out = edges.groupBy(*keys).agg(F.count("*").cast("bigint").alias("user_count"),
                                   F.first("cohort_size").alias("cohort_size"))
    return out.select(*keys, "user_count", "cohort_size",
                      (F.col("user_count") / F.col("cohort_size")).alias("share"))


def state_distribution(links: DataFrame) -> DataFrame:
    """Users per cohort, month and state: the sum of edges into each node."""
    out = links.groupBy("cohort", F.col("target_month").alias("month"), F.col("target_state").alias("state")).agg(
        F.sum("user_count").cast("bigint").alias("users"), F.first("cohort_size").alias("cohort_size"))
    return out.select("cohort", "month", "state", "users", (F.col("users") / F.col("cohort_size")).alias("share"))


def largest_transitions(links: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` biggest month-to-month edges per cohort (the edge table is small per cohort)."""
    w = W.partitionBy("cohort").orderBy(F.col("user_count").desc(), "source_month", "source_state", "target_state")
    ranked = links.where(F.col("source_month").isNotNull()).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "cohort", "rank", "source_month", "source_state", "target_month", "target_state", "user_count")


def check_flow_states(states: DataFrame, links: DataFrame, org: DataFrame) -> DataFrame:
    """Findings: unknown edge states, implausible edge counts, and user-months served by several teams."""
    known = org.select(F.trim("name").alias("_s")).union(
        links.sparkSession.createDataFrame([(PAID,), (NO_SERVICE,)], "_s string")).distinct()
    known = known.withColumn("_known", F.lit(True))
    flagged = (
        links.join(known.withColumnRenamed("_s", "target_state").withColumnRenamed("_known", "_kt"),
                   "target_state", "left")
        .join(known.withColumnRenamed("_s", "source_state").withColumnRenamed("_known", "_ks"), "source_state", "left")
    )
    src_ok = (F.col("source_state") == ENTRY) | F.col("_ks").isNotNull()
    edge_counts = flagged.agg(
        F.count_if(~(src_ok & F.col("_kt").isNotNull())).alias("known_states"),
        F.count_if((F.col("user_count") <= 0) | (F.col("user_count") > F.col("cohort_size"))).alias("positive_counts"),
    )
    multi = states.agg(F.count_if(F.col("team_count") > 1).alias("single_team"))
    both = attach_one_row(edge_counts, multi)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("check_id"), F.col(c).cast("bigint").alias("failures"))
                               for c in ("known_states", "positive_counts", "single_team")]))
    out = both.select(rows.alias("r")).select("r.*")
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("passed")).otherwise(F.lit("failed")))


def check_flow_conservation(links: DataFrame) -> DataFrame:
    """Per node with outflow: passed when inflow equals outflow and the node is not 'paid'."""
    inflow = links.groupBy("cohort", F.col("target_month").alias("month"), F.col("target_state").alias("state")).agg(
        F.sum("user_count").alias("inflow"))
    outflow = links.where(F.col("source_month").isNotNull()).groupBy(
        "cohort", F.col("source_month").alias("month"), F.col("source_state").alias("state")).agg(
        F.sum("user_count").alias("outflow"))
    out = outflow.where(F.col("outflow") > 0).join(inflow, ["cohort", "month", "state"], "left")
    out = out.withColumn("inflow", F.coalesce("inflow", F.lit(0)))
    bad = (F.col("state") == PAID) | (F.col("inflow") != F.col("outflow"))
    return out.select("cohort", "month", "state", F.col("inflow").cast("bigint"), F.col("outflow").cast("bigint"),
                      F.when(bad, F.lit("failed")).otherwise(F.lit("passed")).alias("status"))


def _flow_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    states = month_end_states(t.registrations, t.service_intervals, t.org_units, t.order_lines)
    return t, states


def month_end_states_job(spark: SparkSession, root: str) -> DataFrame:
    return _flow_inputs(spark, root)[1]


def flow_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    t, states = _flow_inputs(spark, root)
    return flow_cohorts(states, t.registrations)


def _links(spark: SparkSession, root: str):
    t, states = _flow_inputs(spark, root)
    return t, states, cohort_links(states, flow_cohorts(states, t.registrations))


def cohort_links_job(spark: SparkSession, root: str) -> DataFrame:
    return _links(spark, root)[2]


def state_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return state_distribution(_links(spark, root)[2])


def largest_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_transitions(_links(spark, root)[2])


def check_flow_states_job(spark: SparkSession, root: str) -> DataFrame:
    t, states, links = _links(spark, root)
    return check_flow_states(states, links, t.org_units)


def check_flow_conservation_job(spark: SparkSession, root: str) -> DataFrame:
    return check_flow_conservation(_links(spark, root)[2])


# Reference SQL (DuckDB) for the flow jobs.
_STATES = """
me AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month,
              CAST(d + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS TIMESTAMP) AS t
       FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(d)),
u AS (SELECT nullif(trim(user_id), '') AS uid, min(regist_time) AS regist_time FROM registrations
      WHERE nullif(trim(user_id), '') IS NOT NULL GROUP BY 1),
si AS (SELECT nullif(trim(s.user_id), '') AS uid, s.*, trim(o.name) AS name
       FROM service_intervals s LEFT JOIN org_units o ON o.unit_id = s.team_id WHERE s.deleted_at IS NULL),
fp AS (SELECT nullif(trim(user_id), '') AS uid, min(paid_time) AS fp FROM order_lines
       WHERE status = 'paid' AND is_test_user = 0 GROUP BY 1),
st AS (
  SELECT u.uid AS user_id, me.month, max(si.name) AS team, CAST(count(si.interval_id) AS INTEGER) AS team_count,
         coalesce(any_value(fp.fp) <= me.t, false) AS paid
  FROM u JOIN me ON me.t >= u.regist_time
  LEFT JOIN si ON si.uid = u.uid AND si.start_time <= me.t AND (si.end_time IS NULL OR me.t < si.end_time)
  LEFT JOIN fp ON fp.uid = u.uid
  GROUP BY 1, 2, me.t)"""

MONTH_END_STATES_SQL = "WITH " + _STATES.strip() + "\nSELECT * FROM st"

_COHORTS = _STATES + """,
co AS (
  SELECT uid AS user_id, strftime(regist_time, '%Y-%m') AS cohort FROM u
  WHERE regist_time >= TIMESTAMP '2025-01-01' AND regist_time < TIMESTAMP '2026-01-01'
  UNION ALL
  SELECT u.uid, 'baseline' FROM u JOIN st ON st.user_id = u.uid
  WHERE u.regist_time < TIMESTAMP '2025-01-01' AND st.month = DATE '2025-01-01' AND NOT st.paid AND st.team IS NOT NULL),
cs AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1),
fc AS (SELECT user_id, cohort, cohort_size FROM co JOIN cs USING (cohort))"""

FLOW_COHORTS_SQL = "WITH " + _COHORTS.strip() + "\nSELECT * FROM fc"

_LINKS = _COHORTS + """,
s2 AS (SELECT st.user_id, fc.cohort, fc.cohort_size, st.month,
              CASE WHEN st.paid THEN 'paid' WHEN st.team IS NOT NULL THEN st.team ELSE 'no_service' END AS state
       FROM st JOIN fc USING (user_id)),
s3 AS (SELECT *, min(CASE WHEN state = 'paid' THEN month END) OVER (PARTITION BY user_id) AS fpm FROM s2),
k AS (SELECT * FROM s3 WHERE fpm IS NULL OR month <= fpm),
k2 AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS firstm,
              lead(month) OVER (PARTITION BY user_id ORDER BY month) AS nm,
              lead(state) OVER (PARTITION BY user_id ORDER BY month) AS ns FROM k),
e AS (
  SELECT user_id, cohort, cohort_size, NULL AS sm, 'cohort' AS ss, strftime(month, '%Y-%m') AS tm, state AS ts
  FROM k2 WHERE month = firstm
  UNION ALL
  SELECT user_id, cohort, cohort_size, strftime(month, '%Y-%m'), state, strftime(nm, '%Y-%m'), ns
  FROM k2 WHERE nm = month + INTERVAL 1 MONTH),
links AS (SELECT cohort, sm AS source_month, ss AS source_state, tm AS target_month, ts AS target_state,
                 count(DISTINCT user_id) AS user_count, any_value(cohort_size) AS cohort_size,
                 count(DISTINCT user_id) / any_value(cohort_size) AS share
          FROM e GROUP BY 1, 2, 3, 4, 5)"""

COHORT_LINKS_SQL = "WITH " + _LINKS.strip() + "\nSELECT * FROM links"

STATE_DISTRIBUTION_SQL = "WITH " + _LINKS.strip() + """
SELECT cohort, target_month, target_state, sum(user_count), sum(user_count) / any_value(cohort_size)
FROM links GROUP BY 1, 2, 3
"""

LARGEST_TRANSITIONS_SQL = "WITH " + _LINKS.strip() + """,
r AS (SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY user_count DESC, source_month, source_state,
                                   target_state) AS rk
      FROM links WHERE source_month IS NOT NULL)
SELECT cohort, rk, source_month, source_state, target_month, target_state, user_count FROM r WHERE rk <= 5
"""

CHECK_FLOW_STATES_SQL = "WITH " + _LINKS.strip() + """,
kn AS (SELECT DISTINCT trim(name) AS s FROM org_units UNION SELECT 'paid' UNION SELECT 'no_service'),
c AS (SELECT
  (SELECT count(*) FROM links WHERE NOT ((source_state = 'cohort' OR source_state IN (SELECT s FROM kn))
                                         AND target_state IN (SELECT s FROM kn))) AS known_states,
  (SELECT count(*) FROM links WHERE user_count <= 0 OR user_count > cohort_size) AS positive_counts,
  (SELECT count(*) FROM st WHERE team_count > 1) AS single_team),
l AS (UNPIVOT c ON known_states, positive_counts, single_team INTO NAME check_id VALUE failures)
SELECT check_id, failures, CASE WHEN failures = 0 THEN 'passed' ELSE 'failed' END FROM l
"""

CHECK_FLOW_CONSERVATION_SQL = "WITH " + _LINKS.strip() + """,
i AS (SELECT cohort, target_month AS month, target_state AS state, sum(user_count) AS inflow FROM links GROUP BY 1, 2, 3),
o AS (SELECT cohort, source_month AS month, source_state AS state, sum(user_count) AS outflow FROM links
      WHERE source_month IS NOT NULL GROUP BY 1, 2, 3)
SELECT o.cohort, o.month, o.state, coalesce(i.inflow, 0), o.outflow,
       CASE WHEN o.state = 'paid' OR coalesce(i.inflow, 0) <> o.outflow THEN 'failed' ELSE 'passed' END
FROM o LEFT JOIN i USING (cohort, month, state) WHERE o.outflow > 0
"""
