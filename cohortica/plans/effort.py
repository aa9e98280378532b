"""Sales effort: per-salesperson sums, scores, breakdowns and alerts over effort facts.

Effort facts hold one row per day, salesperson and user. Exact repeated rows
count once, so every job starts from :func:`distinct_facts`. Aggregations are
pre-reduced to a small grain (salesperson x user, salesperson x stage x day)
before anything is windowed, so a salesperson who owns a large share of the
rows never lands whole in one task. Global figures (the greatest value of a
measure, the mean over days) are one-row aggregates joined back by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from cohortica.functions.ids import clean_id
from cohortica.functions.ratios import div_or_null, div_or_zero
from cohortica.operators.joins import attach_one_row
from cohortica.operators.multisets import count_changes
from cohortica.sources.tables import Tables

SUMS = ["clue_receipts", "outbound_calls", "connected_calls", "wecom_interactions", "followed_up", "call_minutes"]

# Distinct-user populations: name -> the effort column that must be positive.
POPULATIONS = {
    "dialled_users": "outbound_calls",
    "reached_users": "connected_calls",
    "followed_users": "followed_up",
    "messaged_users": "wecom_interactions",
    "lead_users": "clue_receipts",
}

# Score weights, applied in this order to measures normalised by the greatest salesperson.
SCORE_WEIGHTS = [
    ("call_minutes", 0.30),
    ("reached_users", 0.25),
    ("outbound_calls", 0.20),
    ("wecom_interactions", 0.15),
    ("clue_receipts", 0.10),
]

STAGES = ["lower_primary", "upper_primary", "middle", "high", "unknown"]

# Row alerts: type, severity and the condition on one fact row.
ROW_ALERTS = [
    ("high_value_unreached", "high"),
    ("connected_without_followup", "medium"),
    ("low_effective_depth", "medium"),
]


def _row_alert_condition(alert: str) -> Column:
    if alert == "high_value_unreached":
        return (F.col("user_layer") == "high_value") & (F.col("outbound_calls") > 0) & (F.col("connected_calls") == 0)
    if alert == "connected_without_followup":
        return (F.col("connected_calls") > 0) & (F.col("followed_up") == 0)
    if alert == "low_effective_depth":
        return (F.col("outbound_calls") == 1) & (F.col("connected_calls") == 0)
    raise ValueError(alert)


SLICE_DIMENSIONS = ("team_id", "salesperson_id", "stage", "grade", "user_layer", "user_id")


def slice_facts(facts: DataFrame, start=None, end=None, **filters) -> DataFrame:
    """Facts of an inclusive day range and of chosen dimension values.

    Each filter is one value or a list of values of a column in
    ``SLICE_DIMENSIONS``; None, an empty list or 'all' means no filter.
    """
    out = facts
    if start is not None:
        out = out.where(F.col("day") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("day") <= F.lit(end))
    for col, value in filters.items():
        if col not in SLICE_DIMENSIONS:
            raise ValueError(f"cannot slice effort facts by {col!r}")
        values = [value] if isinstance(value, str) else list(value or [])
        if not values or "all" in values:
            continue
        out = out.where(F.col(col).isin(*values))
    return out


def distinct_facts(facts: DataFrame) -> DataFrame:
    """Exact repeated rows once, with trimmed user ids."""
    return facts.dropDuplicates().withColumn("uid", clean_id("user_id"))


def effort_summary(facts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Six sums, distinct reached populations, active days and five ratios per ``by`` group."""
    by = by or ["salesperson_id"]
    df = distinct_facts(facts)
    per_user = df.groupBy(*by, "uid").agg(
        *[F.sum(c).alias(c) for c in SUMS],
        *[F.max(F.col(src) > 0).alias(f"_{name}") for name, src in POPULATIONS.items()],
    )
    known = F.col("uid").isNotNull()
    agg = per_user.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in SUMS],
        F.count("uid").alias("users"),
        *[F.count(F.when(known & F.col(f"_{name}"), 1)).alias(name) for name in POPULATIONS],
    )
    days = df.select(*by, "day").distinct().groupBy(*by).agg(F.count("day").alias("active_days"))
    out = agg.join(days, by, "left")
    return out.select(
        *by,
        *[F.col(c).cast("double" if c == "call_minutes" else "bigint").alias(c) for c in SUMS],
        F.col("users").cast("bigint"),
        *[F.col(n).cast("bigint") for n in POPULATIONS],
        F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
        div_or_zero("connected_calls", "outbound_calls").alias("connect_rate_calls"),
        div_or_zero("reached_users", "dialled_users").alias("connect_rate_users"),
        div_or_zero("followed_users", "reached_users").alias("followup_rate"),
        div_or_zero("outbound_calls", "dialled_users").alias("calls_per_dialled"),
        div_or_zero("call_minutes", "reached_users").alias("minutes_per_reached"),
    )


def effort_score(summary: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """0-100 score: weighted sum of measures divided by the greatest value over all salespeople."""
    greatest = summary.agg(*[F.max(m).cast("double").alias(f"_max_{m}") for m, _ in weights])
    df = attach_one_row(summary, greatest)
    total = None
    for m, w in weights:
        term = F.lit(w) * div_or_zero(m, f"_max_{m}")
        total = term if total is None else total + term
    return df.select("salesperson_id", F.floor(F.lit(100.0) * total + F.lit(0.5)).cast("int").alias("score"))


def rank_salespeople(scores: DataFrame, k: int = 12) -> DataFrame:
    """The top ``k`` by score, ties by id (a distributed top-k, then numbering of the k rows)."""
    top = scores.orderBy(F.col("score").desc(), F.col("salesperson_id").asc()).limit(k)
    w = W.orderBy(F.col("score").desc(), F.col("salesperson_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "salesperson_id", "score")


def effort_heatmap(facts: DataFrame, metric: str = "outbound_calls") -> DataFrame:
    """A summed effort metric (``calls``, outbound calls by default) and reached users per stage x user layer."""
    df = distinct_facts(facts)
    per_user = df.groupBy("stage", "user_layer", "uid").agg(
        F.sum(metric).alias("calls"), F.max(F.col("connected_calls") > 0).alias("_reached")
    )
    return per_user.groupBy("stage", "user_layer").agg(
        F.sum("calls").cast("bigint").alias("calls"),
        F.count(F.when(F.col("uid").isNotNull() & F.col("_reached"), 1)).cast("bigint").alias("reached_users"),
    )


def effort_trend(facts: DataFrame, metric: str = "outbound_calls") -> DataFrame:
    """A daily effort metric (``calls``, outbound calls by default) with its mean over the days present as baseline."""
    daily = distinct_facts(facts).groupBy("day").agg(F.sum(metric).cast("bigint").alias("calls"))
    mean = daily.agg(F.avg("calls").alias("baseline"))
    out = attach_one_row(daily, mean)
    return out.select("day", "calls", "baseline", (F.col("calls") > F.col("baseline")).alias("above_baseline"))


KPI_NAMES = ["outbound_calls", "connected_calls", "reached_users", "call_minutes", "connect_rate_calls",
             "followup_rate"]


def effort_kpi_change(facts: DataFrame, end: dt.date, n: int = 7, flat: float = 0.005) -> DataFrame:
    """Six KPIs over the last ``n`` data days up to ``end`` against the ``n`` days before them."""
    df = distinct_facts(facts).where(F.col("day") <= F.lit(end))
    # The distinct days are bounded by the calendar, not by the data volume.
    days = df.select("day").distinct()
    ranked = days.withColumn("_r", F.row_number().over(W.orderBy(F.col("day").desc())))
    sets = ranked.where(F.col("_r") <= 2 * n).select(
        "day", F.when(F.col("_r") <= n, F.lit("current")).otherwise(F.lit("previous")).alias("_set")
    )
    tagged = df.join(F.broadcast(sets), "day")
    per_user = tagged.groupBy("_set", "uid").agg(
        F.sum("outbound_calls").alias("outbound_calls"), F.sum("connected_calls").alias("connected_calls"),
        F.sum("call_minutes").alias("call_minutes"), F.max(F.col("connected_calls") > 0).alias("_reached"),
        F.max(F.col("followed_up") > 0).alias("_followed"),
    )
    known = F.col("uid").isNotNull()
    agg = per_user.groupBy("_set").agg(
        F.sum("outbound_calls").cast("double").alias("outbound_calls"),
        F.sum("connected_calls").cast("double").alias("connected_calls"),
        F.count(F.when(known & F.col("_reached"), 1)).cast("double").alias("reached_users"),
        F.count(F.when(known & F.col("_followed"), 1)).cast("double").alias("_followed"),
        F.sum("call_minutes").cast("double").alias("call_minutes"),
    )
    agg = agg.withColumn("connect_rate_calls", div_or_zero("connected_calls", "outbound_calls")).withColumn(
        "followup_rate", div_or_zero("_followed", "reached_users")
    )
    stacked = agg.select(
        "_set", F.explode(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(k).alias("v")) for k in KPI_NAMES])).alias("s")
    ).select("_set", "s.kpi", "s.v")
    kpis = stacked.sparkSession.createDataFrame([(k, i) for i, k in enumerate(KPI_NAMES)], "kpi string, _o int")
    cur = stacked.where(F.col("_set") == "current").select("kpi", F.col("v").alias("current"))
    prev = stacked.where(F.col("_set") == "previous").select("kpi", F.col("v").alias("previous"))
    out = kpis.join(cur, "kpi", "left").join(prev, "kpi", "left")
    out = out.withColumn("current", F.coalesce("current", F.lit(0.0))).withColumn(
        "previous", F.coalesce("previous", F.lit(0.0))
    )
    change = F.when(F.col("previous") != 0, F.col("current") / F.col("previous") - 1)
    out = out.withColumn("change", change)
    direction = (
        F.when(F.col("change").isNull(), F.lit(None).cast("string"))
        .when(F.abs("change") <= flat, F.lit("flat"))
        .when(F.col("change") > 0, F.lit("up"))
        .otherwise(F.lit("down"))
    )
    return out.orderBy("_o").select("kpi", "current", "previous", "change", direction.alias("direction"))


LAYERS = ["high_value", "renewal", "new", "old_unpaid"]
GRIDS = {"stage": STAGES, "user_layer": LAYERS}


def effort_distribution(facts: DataFrame, dim: str = "stage") -> DataFrame:
    """Each salesperson's calls and call share in every value of a fixed grid (stages, or user layers)."""
    grid = GRIDS[dim]
    per_sp = distinct_facts(facts).groupBy("salesperson_id").agg(
        F.sum("outbound_calls").alias("_total"),
        *[F.sum(F.when(F.col(dim) == v, F.col("outbound_calls")).otherwise(0)).alias(f"_c{i}")
          for i, v in enumerate(grid)],
    )
    cells = F.explode(F.array(*[F.struct(F.lit(v).alias(dim), F.col(f"_c{i}").alias("calls"))
                                for i, v in enumerate(grid)]))
    out = per_sp.select("salesperson_id", "_total", cells.alias("c")).select("salesperson_id", "_total", "c.*")
    return out.select(
        "salesperson_id", dim, F.col("calls").cast("bigint").alias("calls"),
        div_or_zero("calls", "_total").alias("share"),
    )


def with_row_alerts(df: DataFrame) -> DataFrame:
    """Add ``alerts``: the row alert types a fact row raises, in catalog order."""
    structs = [F.when(_row_alert_condition(a), F.lit(a)) for a, _ in ROW_ALERTS]
    return df.withColumn("alerts", F.filter(F.array(*structs), lambda x: x.isNotNull()))


def row_alerts(facts: DataFrame, alert: str) -> DataFrame:
    """One alert row per distinct fact row meeting the alert's condition."""
    severity = dict(ROW_ALERTS)[alert]
    df = facts.dropDuplicates().where(_row_alert_condition(alert))
    return df.select("day", "salesperson_id", "user_id", F.lit(alert).alias("alert_type"),
                     F.lit(severity).alias("severity"))


def user_drilldown(facts: DataFrame, search: str | None = None) -> DataFrame:
    """Per user: effort totals, salespeople and the sorted set of row alerts, most-called first.

    ``search`` keeps users whose trimmed id contains the text, case ignored.
    """
    df = with_row_alerts(distinct_facts(facts))
    if search:
        df = df.where(F.lower("uid").contains(search.strip().lower()))
    per_pair = df.groupBy("uid", "salesperson_id").agg(
        F.sum("outbound_calls").alias("outbound_calls"), F.sum("connected_calls").alias("connected_calls"),
        F.sum("followed_up").alias("followed_up"), F.sum("call_minutes").alias("call_minutes"),
        *[F.max(F.array_contains("alerts", a)).alias(a) for a, _ in ROW_ALERTS],
    )
    raised = F.array(*[F.when(F.max(a), F.lit(a)) for a, _ in ROW_ALERTS])
    out = per_pair.groupBy("uid").agg(
        F.sum("outbound_calls").cast("bigint").alias("outbound_calls"),
        F.sum("connected_calls").cast("bigint").alias("connected_calls"),
        F.sum("followed_up").cast("bigint").alias("followed_up"),
        F.sum("call_minutes").cast("double").alias("call_minutes"),
        F.count("salesperson_id").cast("bigint").alias("salespeople"),
        F.array_sort(F.array_compact(raised)).alias("alerts"),
    )
    return out.orderBy(F.col("outbound_calls").desc(), F.col("uid").asc()).select(
        F.col("uid").alias("user_id"), "outbound_calls", "connected_calls", "followed_up", "call_minutes",
        "salespeople", "alerts",
    )


def single_stage_concentration(facts: DataFrame, min_calls: int = 8, min_share: float = 0.75) -> DataFrame:
    """Salespeople with at least ``min_calls`` calls and one stage holding ``min_share`` of them."""
    df = distinct_facts(facts)
    per_stage = df.groupBy("salesperson_id", "stage").agg(F.sum("outbound_calls").alias("calls"))
    per_sp = per_stage.groupBy("salesperson_id").agg(
        F.sum("calls").alias("total"),
        F.min(F.struct((-F.col("calls")).alias("neg"), F.col("stage").alias("stage"))).alias("top"),
    )
    out = per_sp.select(
        "salesperson_id", "total", F.col("top.stage").alias("top_stage"),
        div_or_null(-F.col("top.neg"), "total").alias("share"),
    )
    return out.where((F.col("total") >= min_calls) & (F.col("share") >= min_share)).select(
        "salesperson_id", "top_stage", "share", F.lit("low").alias("severity")
    )


def _share_drops(facts: DataFrame, min_earlier_calls: int, drop: float) -> DataFrame:
    df = distinct_facts(facts)
    cells = df.groupBy("salesperson_id", "stage", "day").agg(F.sum("outbound_calls").alias("calls"))
    # At most days x stages rows per salesperson, so the window stays small per group.
    latest = cells.withColumn("_latest", F.max("day").over(W.partitionBy("salesperson_id")))
    is_latest = F.col("day") == F.col("_latest")
    per_stage = latest.groupBy("salesperson_id", "stage").agg(
        F.sum(F.when(~is_latest, F.col("calls")).otherwise(0)).alias("earlier_calls"),
        F.sum(F.when(is_latest, F.col("calls")).otherwise(0)).alias("latest_calls"),
        F.max("_latest").alias("latest_day"),
    )
    tot = W.partitionBy("salesperson_id")
    shares = per_stage.select(
        "salesperson_id", "stage", "earlier_calls", "latest_day",
        div_or_zero("earlier_calls", F.sum("earlier_calls").over(tot)).alias("earlier_share"),
        div_or_zero("latest_calls", F.sum("latest_calls").over(tot)).alias("latest_share"),
    )
    return shares.where(
        (F.col("earlier_calls") >= min_earlier_calls) & (F.col("earlier_share") - F.col("latest_share") >= drop)
    )


def share_drop(facts: DataFrame, min_earlier_calls: int = 4, drop: float = 0.2) -> DataFrame:
    """Stages whose call share on a salesperson's latest day fell by ``drop`` or more against earlier days."""
    return _share_drops(facts, min_earlier_calls, drop).select(
        "salesperson_id", "stage", "earlier_share", "latest_share", F.lit("medium").alias("severity"))


# The measure that each row alert reports.
ROW_ALERT_VALUES = {"high_value_unreached": "outbound_calls", "connected_without_followup": "connected_calls",
                    "low_effective_depth": "outbound_calls"}
SEVERITIES = ("high", "medium", "low")


def effort_alerts(facts: DataFrame) -> DataFrame:
    """All row, salesperson and stage alerts in one list, the most severe first.

    The row alerts of a fact come from one scan. Equal alerts of different facts all stay.
    """
    raised = F.array_compact(F.array(*[
        F.when(_row_alert_condition(alert), F.struct(
            F.lit(severity).alias("severity"), F.lit(alert).alias("alert_type"),
            F.col(ROW_ALERT_VALUES[alert]).cast("double").alias("value"))) for alert, severity in ROW_ALERTS]))
    columns = ["severity", "alert_type", "day", "salesperson_id", "user_id", "stage", "value"]
    rows = facts.dropDuplicates().withColumn("alert", F.explode(raised)).select(
        "alert.severity", "alert.alert_type", "day", "salesperson_id", "user_id", "stage", "alert.value")
    nobody = F.lit(None).cast("string").alias("user_id")
    focused = single_stage_concentration(facts).select(
        "severity", F.lit("single_stage_concentration").alias("alert_type"), F.lit(None).cast("date").alias("day"),
        "salesperson_id", nobody, F.col("top_stage").alias("stage"), F.col("share").alias("value"))
    dropped = _share_drops(facts, 4, 0.2).select(
        F.lit("medium").alias("severity"), F.lit("share_drop").alias("alert_type"), F.col("latest_day").alias("day"),
        "salesperson_id", nobody, "stage", (F.col("latest_share") - F.col("earlier_share")).alias("value"))
    rank = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.col("severity"))
    return rows.unionByName(focused).unionByName(dropped).orderBy(
        rank, *[F.col(c).asc_nulls_last() for c in columns[1:-1]]).select(*columns)


def alert_changes(facts: DataFrame) -> DataFrame:
    """Alerts that the table's latest day added to the alert list or took from it, with their number of copies.

    Alerts have no key, so both lists are compared as multisets: an alert whose value changed appears with both.
    """
    latest = attach_one_row(facts, facts.agg(F.max("day").alias("_latest")))
    earlier = latest.where(F.col("day") < F.col("_latest")).drop("_latest")
    return count_changes(effort_alerts(earlier), effort_alerts(facts))


EFFORT_END = dt.date(2026, 8, 31)


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).effort_facts


def effort_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_summary(_facts(spark, root))


def effort_score_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_score(effort_summary(_facts(spark, root)))


def effort_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_heatmap(_facts(spark, root))


def effort_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_trend(_facts(spark, root))


def rank_salespeople_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_salespeople(effort_score(effort_summary(_facts(spark, root))))


def effort_kpi_change_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_kpi_change(_facts(spark, root), EFFORT_END)


def effort_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_distribution(_facts(spark, root))


def user_drilldown_job(spark: SparkSession, root: str) -> DataFrame:
    return user_drilldown(_facts(spark, root))


def high_value_unreached_job(spark: SparkSession, root: str) -> DataFrame:
    return row_alerts(_facts(spark, root), "high_value_unreached")


def connected_without_followup_job(spark: SparkSession, root: str) -> DataFrame:
    return row_alerts(_facts(spark, root), "connected_without_followup")


def low_effective_depth_job(spark: SparkSession, root: str) -> DataFrame:
    return row_alerts(_facts(spark, root), "low_effective_depth")


def single_stage_concentration_job(spark: SparkSession, root: str) -> DataFrame:
    return single_stage_concentration(_facts(spark, root))


def share_drop_job(spark: SparkSession, root: str) -> DataFrame:
    return share_drop(_facts(spark, root))


def effort_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return effort_alerts(_facts(spark, root))


def alert_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return alert_changes(_facts(spark, root))


# Reference SQL (DuckDB) for the effort jobs.
_FACTS = "f AS (SELECT DISTINCT * FROM effort_facts), d AS (SELECT *, nullif(trim(user_id), '') AS uid FROM f)"

EFFORT_SUMMARY_SQL = f"""
WITH {_FACTS}, s AS (
  SELECT salesperson_id,
         sum(clue_receipts) AS clue_receipts, sum(outbound_calls) AS outbound_calls,
         sum(connected_calls) AS connected_calls, sum(wecom_interactions) AS wecom_interactions,
         sum(followed_up) AS followed_up, sum(call_minutes) AS call_minutes,
         count(DISTINCT uid) AS users,
         count(DISTINCT CASE WHEN outbound_calls > 0 THEN uid END) AS dialled_users,
         count(DISTINCT CASE WHEN connected_calls > 0 THEN uid END) AS reached_users,
         count(DISTINCT CASE WHEN followed_up > 0 THEN uid END) AS followed_users,
         count(DISTINCT CASE WHEN wecom_interactions > 0 THEN uid END) AS messaged_users,
         count(DISTINCT CASE WHEN clue_receipts > 0 THEN uid END) AS lead_users,
         count(DISTINCT day) AS active_days
  FROM d GROUP BY salesperson_id)
SELECT *,
  CASE WHEN outbound_calls = 0 THEN 0 ELSE connected_calls / outbound_calls END,
  CASE WHEN dialled_users = 0 THEN 0 ELSE reached_users / dialled_users END,
  CASE WHEN reached_users = 0 THEN 0 ELSE followed_users / reached_users END,
  CASE WHEN dialled_users = 0 THEN 0 ELSE outbound_calls / dialled_users END,
  CASE WHEN reached_users = 0 THEN 0 ELSE call_minutes / reached_users END
FROM s
"""

_SCORE = f"""
WITH {_FACTS}, s AS (
  SELECT salesperson_id, sum(call_minutes) AS m1, count(DISTINCT CASE WHEN connected_calls > 0 THEN uid END) AS m2,
         sum(outbound_calls) AS m3, sum(wecom_interactions) AS m4, sum(clue_receipts) AS m5
  FROM d GROUP BY salesperson_id),
g AS (SELECT max(m1) AS g1, max(m2) AS g2, max(m3) AS g3, max(m4) AS g4, max(m5) AS g5 FROM s),
sc AS (
  SELECT salesperson_id, CAST(floor(100.0 * (
      0.30 * CASE WHEN g1 = 0 THEN 0 ELSE m1 / g1 END
    + 0.25 * CASE WHEN g2 = 0 THEN 0 ELSE m2 / g2 END
    + 0.20 * CASE WHEN g3 = 0 THEN 0 ELSE m3 / g3 END
    + 0.15 * CASE WHEN g4 = 0 THEN 0 ELSE m4 / g4 END
    + 0.10 * CASE WHEN g5 = 0 THEN 0 ELSE m5 / g5 END) + 0.5) AS INTEGER) AS score
  FROM s, g)
"""

EFFORT_SCORE_SQL = _SCORE + "SELECT salesperson_id, score FROM sc"

RANK_SALESPEOPLE_SQL = _SCORE + """
SELECT row_number() OVER (ORDER BY score DESC, salesperson_id) AS rank, salesperson_id, score
FROM sc ORDER BY score DESC, salesperson_id LIMIT 12
"""

EFFORT_HEATMAP_SQL = f"""
WITH {_FACTS}
SELECT stage, user_layer, sum(outbound_calls) AS calls,
       count(DISTINCT CASE WHEN connected_calls > 0 THEN uid END) AS reached_users
FROM d GROUP BY stage, user_layer
"""

EFFORT_TREND_SQL = f"""
WITH {_FACTS}, t AS (SELECT day, sum(outbound_calls) AS calls FROM d GROUP BY day)
SELECT day, calls, avg(calls) OVER () AS baseline, calls > avg(calls) OVER () AS above_baseline FROM t
"""

EFFORT_KPI_CHANGE_SQL = f"""
WITH {_FACTS},
days AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS r FROM (SELECT DISTINCT day FROM d WHERE day <= DATE '2026-08-31')),
t AS (SELECT d.*, CASE WHEN r <= 7 THEN 'current' ELSE 'previous' END AS st FROM d JOIN days USING (day) WHERE r <= 14),
k AS (
  SELECT st, CAST(sum(outbound_calls) AS DOUBLE) AS outbound_calls, CAST(sum(connected_calls) AS DOUBLE) AS connected_calls,
         CAST(count(DISTINCT CASE WHEN connected_calls > 0 THEN uid END) AS DOUBLE) AS reached_users,
         CAST(count(DISTINCT CASE WHEN followed_up > 0 THEN uid END) AS DOUBLE) AS followed,
         sum(call_minutes) AS call_minutes
  FROM t GROUP BY st),
kk AS (SELECT *, CASE WHEN outbound_calls = 0 THEN 0 ELSE connected_calls / outbound_calls END AS connect_rate_calls,
              CASE WHEN reached_users = 0 THEN 0 ELSE followed / reached_users END AS followup_rate FROM k),
l AS (UNPIVOT kk ON outbound_calls, connected_calls, reached_users, call_minutes, connect_rate_calls, followup_rate
      INTO NAME kpi VALUE v),
names AS (SELECT * FROM (VALUES ('outbound_calls'), ('connected_calls'), ('reached_users'), ('call_minutes'),
                                ('connect_rate_calls'), ('followup_rate')) AS n(kpi)),
p AS (SELECT n.kpi, coalesce(c.v, 0) AS cur, coalesce(p.v, 0) AS prev
      FROM names n LEFT JOIN l c ON c.kpi = n.kpi AND c.st = 'current' LEFT JOIN l p ON p.kpi = n.kpi AND p.st = 'previous')
SELECT kpi, cur, prev, CASE WHEN prev <> 0 THEN cur / prev - 1 END AS change,
       CASE WHEN prev = 0 THEN NULL WHEN abs(cur / prev - 1) <= 0.005 THEN 'flat'
            WHEN cur / prev - 1 > 0 THEN 'up' ELSE 'down' END
FROM p
"""

EFFORT_DISTRIBUTION_SQL = f"""
WITH {_FACTS},
sp AS (SELECT salesperson_id, sum(outbound_calls) AS total FROM d GROUP BY 1),
st AS (SELECT * FROM (VALUES ('lower_primary'), ('upper_primary'), ('middle'), ('high'), ('unknown')) AS s(stage)),
c AS (SELECT salesperson_id, stage, sum(outbound_calls) AS calls FROM d GROUP BY 1, 2)
SELECT sp.salesperson_id, st.stage, coalesce(c.calls, 0) AS calls,
       CASE WHEN sp.total = 0 THEN 0 ELSE coalesce(c.calls, 0) / sp.total END AS share
FROM sp CROSS JOIN st LEFT JOIN c ON c.salesperson_id = sp.salesperson_id AND c.stage = st.stage
"""

_ALERT_ROWS = """
SELECT day, salesperson_id, user_id, '{a}' AS alert_type, '{s}' AS severity FROM f WHERE {cond}
"""

_CONDS = {
    "high_value_unreached": "user_layer = 'high_value' AND outbound_calls > 0 AND connected_calls = 0",
    "connected_without_followup": "connected_calls > 0 AND followed_up = 0",
    "low_effective_depth": "outbound_calls = 1 AND connected_calls = 0",
}

HIGH_VALUE_UNREACHED_SQL = "WITH " + _FACTS + _ALERT_ROWS.format(
    a="high_value_unreached", s="high", cond=_CONDS["high_value_unreached"])
CONNECTED_WITHOUT_FOLLOWUP_SQL = "WITH " + _FACTS + _ALERT_ROWS.format(
    a="connected_without_followup", s="medium", cond=_CONDS["connected_without_followup"])
LOW_EFFECTIVE_DEPTH_SQL = "WITH " + _FACTS + _ALERT_ROWS.format(
    a="low_effective_depth", s="medium", cond=_CONDS["low_effective_depth"])

USER_DRILLDOWN_SQL = f"""
WITH {_FACTS},
a AS (
  SELECT uid, 'high_value_unreached' AS t FROM d WHERE {_CONDS['high_value_unreached']}
  UNION SELECT uid, 'connected_without_followup' FROM d WHERE {_CONDS['connected_without_followup']}
  UNION SELECT uid, 'low_effective_depth' FROM d WHERE {_CONDS['low_effective_depth']}),
al AS (SELECT uid, list_sort(list(DISTINCT t)) AS alerts FROM a GROUP BY uid)
SELECT d.uid, sum(outbound_calls) AS outbound_calls, sum(connected_calls), sum(followed_up), sum(call_minutes),
       count(DISTINCT salesperson_id), coalesce(any_value(al.alerts), []::VARCHAR[])
FROM d LEFT JOIN al ON al.uid = d.uid
GROUP BY d.uid ORDER BY outbound_calls DESC, d.uid
"""

SINGLE_STAGE_CONCENTRATION_SQL = f"""
WITH {_FACTS},
c AS (SELECT salesperson_id, stage, sum(outbound_calls) AS calls FROM d GROUP BY 1, 2),
r AS (SELECT *, sum(calls) OVER (PARTITION BY salesperson_id) AS total,
             row_number() OVER (PARTITION BY salesperson_id ORDER BY calls DESC, stage) AS rn FROM c)
SELECT salesperson_id, stage AS top_stage, calls / total AS share, 'low' AS severity
FROM r WHERE rn = 1 AND total >= 8 AND calls / total >= 0.75
"""

SHARE_DROP_SQL = f"""
WITH {_FACTS},
c AS (SELECT salesperson_id, stage, day, sum(outbound_calls) AS calls FROM d GROUP BY 1, 2, 3),
l AS (SELECT *, max(day) OVER (PARTITION BY salesperson_id) AS latest FROM c),
s AS (SELECT salesperson_id, stage,
             sum(CASE WHEN day < latest THEN calls ELSE 0 END) AS ec,
             sum(CASE WHEN day = latest THEN calls ELSE 0 END) AS lc
      FROM l GROUP BY 1, 2),
t AS (SELECT *, sum(ec) OVER (PARTITION BY salesperson_id) AS et, sum(lc) OVER (PARTITION BY salesperson_id) AS lt FROM s),
u AS (SELECT salesperson_id, stage, ec, CASE WHEN et = 0 THEN 0 ELSE ec / et END AS es,
             CASE WHEN lt = 0 THEN 0 ELSE lc / lt END AS ls FROM t)
SELECT salesperson_id, stage, es, ls, 'medium' FROM u WHERE ec >= 4 AND es - ls >= 0.2
"""

EFFORT_ALERTS_SQL = f"""
WITH {_FACTS},
a AS (
  SELECT 'high' AS severity, 'high_value_unreached' AS alert_type, day, salesperson_id, user_id, stage,
         CAST(outbound_calls AS DOUBLE) AS value FROM f WHERE {_CONDS['high_value_unreached']}
  UNION ALL SELECT 'medium', 'connected_without_followup', day, salesperson_id, user_id, stage, connected_calls
  FROM f WHERE {_CONDS['connected_without_followup']}
  UNION ALL SELECT 'medium', 'low_effective_depth', day, salesperson_id, user_id, stage, outbound_calls
  FROM f WHERE {_CONDS['low_effective_depth']}
  UNION ALL SELECT severity, 'single_stage_concentration', NULL, salesperson_id, NULL, top_stage, share
  FROM ({SINGLE_STAGE_CONCENTRATION_SQL})
  UNION ALL SELECT 'medium', 'share_drop', l.day, s.salesperson_id, NULL, s.stage, s.ls - s.es
  FROM ({SHARE_DROP_SQL}) s
  JOIN (SELECT salesperson_id, max(day) AS day FROM f GROUP BY 1) l ON l.salesperson_id = s.salesperson_id)
SELECT * FROM a
ORDER BY CASE severity WHEN 'high' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END, alert_type, day NULLS LAST,
         salesperson_id NULLS LAST, user_id NULLS LAST, stage NULLS LAST
"""

ALERT_CHANGES_SQL = f"""
WITH after_ AS (SELECT * REPLACE (round(value, 6) AS value) FROM ({EFFORT_ALERTS_SQL})),
before_ AS (SELECT * REPLACE (round(value, 6) AS value) FROM (
  WITH effort_facts AS (SELECT * FROM main.effort_facts WHERE day < (SELECT max(day) FROM main.effort_facts))
  SELECT * FROM ({EFFORT_ALERTS_SQL})))
SELECT severity, alert_type, day, salesperson_id, user_id, stage, value, sum(b), sum(a), sum(a) - sum(b)
FROM (SELECT *, 1 AS b, 0 AS a FROM before_ UNION ALL SELECT *, 0, 1 FROM after_)
GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING sum(a) <> sum(b)
"""
