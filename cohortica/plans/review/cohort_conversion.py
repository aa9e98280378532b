"""Campaign review: conversion of a pre-sale cohort (deposit or lead-in buyers) during the campaign.

The cohort is reduced to one row per period and user (its anchor) before any
later order is joined, so a user with several later orders never multiplies
the cohort's own counts or amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest, Window
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import flow_class
from cohortica.functions.ratios import div_or_null
from cohortica.operators.filters import distinct_lines, valid_lines
from cohortica.operators.grids import literal_grid
from cohortica.operators.periods import period_predicate, tag_periods
from cohortica.plans.review.common import is_prepared
from cohortica.plans.review.overview import campaign_lines, with_total
from cohortica.sources.tables import Tables

COLS = ["line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price", "is_test_user",
        "strategy_type", "category_l1"]
CHANNELS = ("app", "sales", "total")


def presale_lines(lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """All that pre-sale cohorts read of the order history: lines of both strategies in any of their source windows."""
    kinds = ("deposit", "reservoir")
    windows = [(kind, w) for kind in kinds for p in req.periods if (w := req.source_window(kind, p)) is not None]
    return lines.select(*COLS).where(F.col("strategy_type").isin(*kinds) & period_predicate("paid_time", windows))


def source_lines(lines: DataFrame, kind: str, windows: list[tuple[str, Window]]) -> DataFrame:
    """Valid lines (no price floor) of one pre-sale strategy inside each period's source window."""
    df = tag_periods(lines.select(*COLS).where(F.col("strategy_type") == kind), "paid_time", windows)
    return distinct_lines(valid_lines(df, min_price=None))


def cohort_anchors(src: DataFrame) -> DataFrame:
    """One row per period and user: source orders and amount, earliest time, channel of the latest line."""
    return src.groupBy("period", "uid").agg(
        F.count_distinct("order_id").alias("source_orders"),
        F.sum(F.col("line_amount").cast("decimal(18,2)")).alias("source_amount"),
        F.min("paid_time").alias("anchor"),
        F.max_by("channel", F.struct("paid_time", "order_id")).alias("cohort_channel"),
    )


def later_lines(lines: DataFrame, req: CampaignRequest, anchors: DataFrame, src: DataFrame | None,
                strict: bool = True) -> DataFrame:
    """Valid campaign lines of cohort users after their anchor, optionally without source orders.

    The anchor side has one row per user, so a hot user only lengthens one
    side; adaptive execution splits such a partition.
    """
    df = campaign_lines(lines, req, extra=COLS)
    joined = df.join(anchors.select("period", "uid", "anchor", "cohort_channel"), ["period", "uid"], "inner")
    after = F.col("paid_time") > F.col("anchor") if strict else F.col("paid_time") >= F.col("anchor")
    later = joined.where(after)
    if src is not None:
        # A left anti join would be moved below the join with the cohort, and every campaign line shuffled by order.
        orders = src.select("period", "order_id").distinct().withColumn("_source", F.lit(True))
        later = later.join(orders, ["period", "order_id"], "left").where("_source IS NULL").drop("_source")
    return later


def _source_cells(anchors: DataFrame) -> DataFrame:
    return with_total(
        anchors.withColumnRenamed("cohort_channel", "channel"),
        ["period"],
        [F.count("*").alias("source_users"), F.sum("source_orders").alias("source_orders"),
         F.sum("source_amount").cast("double").alias("source_amount")],
    )


def _densify(cells: DataFrame, req: CampaignRequest, counts: list[str], amounts: list[str]) -> DataFrame:
    grid = literal_grid(cells.sparkSession, period=list(req.periods), channel=list(CHANNELS))
    out = grid.join(F.broadcast(cells), ["period", "channel"], "left")
    out = out.fillna(0, subset=counts).fillna(0.0, subset=amounts)
    for c in counts:
        out = out.withColumn(c, F.col(c).cast("bigint"))
    return out


def deposit_conversion(lines: DataFrame, req: CampaignRequest, history: DataFrame | None = None) -> DataFrame:
    """Depositors of each period's source window and their tail orders in the campaign.

    Here and below, ``history`` is the order line table when ``lines`` holds only the campaign's prepared lines.
    """
    windows = [(p, req.source_window("deposit", p)) for p in req.periods]
    src = source_lines(lines if history is None else history, "deposit", windows)
    anchors = cohort_anchors(src)
    tails = later_lines(lines, req, anchors, src).withColumn("channel", F.col("cohort_channel"))
    tail_cells = with_total(
        tails, ["period"],
        [F.count_distinct("uid").alias("tail_users"), F.count_distinct("order_id").alias("tail_orders"),
         F.sum(F.col("line_amount").cast("decimal(18,2)")).cast("double").alias("tail_revenue")],
    )
    cells = _source_cells(anchors).join(tail_cells, ["period", "channel"], "left")
    out = _densify(cells, req, ["source_users", "source_orders", "tail_users", "tail_orders"],
                   ["source_amount", "tail_revenue"])
    return out.select(
        "period", "channel", "source_users", "source_orders", "source_amount", "tail_users", "tail_orders",
        "tail_revenue", div_or_null("tail_users", "source_users").alias("tail_rate"),
        (F.col("source_users") - F.col("tail_users")).alias("unconverted_users"),
    )


def reservoir_conversion(lines: DataFrame, req: CampaignRequest, source_kind: str = "deposit",
                         history: DataFrame | None = None) -> DataFrame:
    """Lead-in buyers of the source window, their later conversion and bundle upgrade.

    ``source_kind`` names whose source windows the cohort uses; the packaged job
    uses the same source windows as the deposit cohort.
    """
    windows = [(p, req.source_window(source_kind, p)) for p in req.periods]
    src = source_lines(lines if history is None else history, "reservoir", windows)
    anchors = cohort_anchors(src)
    conv = (
        later_lines(lines, req, anchors, None)
        .withColumn("channel", F.col("cohort_channel"))
        .withColumn("cls", flow_class())
    )
    dec = F.col("line_amount").cast("decimal(18,2)")
    conv_cells = with_total(
        conv, ["period"],
        [F.count_distinct("uid").alias("converted_users"),
         F.sum(dec).cast("double").alias("converted_revenue"),
         F.count_distinct(F.when(F.col("cls") == "bundle", F.col("uid"))).alias("upgraded_users"),
         F.sum(F.when(F.col("cls") == "bundle", dec)).cast("double").alias("upgrade_revenue")],
    )
    cells = _source_cells(anchors).join(conv_cells, ["period", "channel"], "left")
    out = _densify(cells, req, ["source_users", "converted_users", "upgraded_users"],
                   ["converted_revenue", "upgrade_revenue"])
    return out.select(
        "period", "channel", "source_users", "converted_users", "converted_revenue",
        div_or_null("converted_users", "source_users").alias("conversion_rate"),
        "upgraded_users", "upgrade_revenue", div_or_null("upgraded_users", "source_users").alias("upgrade_rate"),
    )


ACTIVITY_GROUPS = ("active", "inactive")


def reservoir_activity_split(lines: DataFrame, activity: DataFrame, req: CampaignRequest,
                             source_kind: str = "deposit", history: DataFrame | None = None) -> DataFrame:
    """Bundle upgrades of lead-in buyers who were active in the campaign, and of those who were not.

    One row per period, channel and group. ``source_kind`` is that of :func:`reservoir_conversion`, whose figures
    the two groups add up to.
    """
    windows = [(p, req.source_window(source_kind, p)) for p in req.periods]
    anchors = cohort_anchors(source_lines(lines if history is None else history, "reservoir", windows))
    upgrades = later_lines(lines, req, anchors, None).where(flow_class() == "bundle").groupBy("period", "uid").agg(
        F.sum(F.col("line_amount").cast("decimal(18,2)")).alias("revenue"), F.lit(True).alias("upgraded"))
    rows = activity if is_prepared(activity) else tag_periods(
        activity.select("day", "user_id"), "day", req.period_windows(), kind="day").withColumn("uid", clean_id("user_id"))
    active = rows.select("period", "uid").distinct().withColumn("activity", F.lit("active"))
    users = anchors.join(upgrades, ["period", "uid"], "left").join(active, ["period", "uid"], "left").select(
        "period", F.explode(F.array("cohort_channel", F.lit("total"))).alias("channel"),
        F.coalesce("activity", F.lit("inactive")).alias("activity"), "upgraded", "revenue")
    cells = users.groupBy("period", "channel", "activity").agg(
        F.count("*").alias("source_users"), F.count("upgraded").alias("upgraded_users"),
        F.sum("revenue").cast("double").alias("upgrade_revenue"))
    grid = literal_grid(lines.sparkSession, period=list(req.periods), channel=list(CHANNELS),
                        activity=list(ACTIVITY_GROUPS))
    out = grid.join(cells, ["period", "channel", "activity"], "left").fillna(
        0, subset=["source_users", "upgraded_users", "upgrade_revenue"])
    return out.select("period", "channel", "activity", "source_users", "upgraded_users", "upgrade_revenue",
                      div_or_null("upgraded_users", "source_users").alias("upgrade_rate"))


def upgrades_by_activity(lines: DataFrame, activity: DataFrame, req: CampaignRequest,
                         source_kind: str = "reservoir", history: DataFrame | None = None) -> DataFrame:
    """The same split with a column per group and measure, as a block of review metrics."""
    split = reservoir_activity_split(lines, activity, req, source_kind, history)
    return split.groupBy("period", "channel").agg(*[
        F.max(F.when(F.col("activity") == group, F.col(measure))).alias(f"{group}_{measure}")
        for measure in ("source_users", "upgraded_users", "upgrade_rate") for group in ACTIVITY_GROUPS])


def review_deposit_conversion_job(spark, root: str) -> DataFrame:
    return deposit_conversion(Tables(spark, root).order_lines, SUMMER_2026)


def review_reservoir_conversion_job(spark, root: str) -> DataFrame:
    return reservoir_conversion(Tables(spark, root).order_lines, SUMMER_2026)


def reservoir_activity_split_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reservoir_activity_split(t.order_lines, t.activity_day, SUMMER_2026)


_SRC_PARTS = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
valid AS (
  SELECT *, trim(user_id) AS uid, CASE WHEN channel_attr = 'app' THEN 'app' ELSE 'sales' END AS channel
  FROM l WHERE trim(user_id) <> '' AND is_test_user = 0 AND channel_attr IN ('app', 'telesales')
),
src AS (
  SELECT CASE WHEN paid_time >= TIMESTAMP '2026-05-01' AND paid_time < TIMESTAMP '2026-07-01'
              THEN 'current' ELSE 'last_year' END AS period, *
  FROM valid
  WHERE strategy_type = '{kind}'
    AND ((paid_time >= TIMESTAMP '2026-05-01' AND paid_time < TIMESTAMP '2026-07-01')
      OR (paid_time >= TIMESTAMP '2025-05-01' AND paid_time < TIMESTAMP '2025-07-01'))
),
anchors AS (
  SELECT period, uid, count(DISTINCT order_id) AS source_orders, sum(CAST(line_amount AS DECIMAL(18,2))) AS amt,
         min(paid_time) AS anchor, arg_max(channel, (paid_time, order_id)) AS channel
  FROM src GROUP BY 1, 2
),
camp AS (
  SELECT CASE WHEN paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01'
              THEN 'current' ELSE 'last_year' END AS period, *
  FROM valid
  WHERE list_price >= 39
    AND ((paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01')
      OR (paid_time >= TIMESTAMP '2025-07-01' AND paid_time < TIMESTAMP '2025-09-01'))
),
grid AS (
  SELECT p.period, c.channel FROM (VALUES ('current'), ('last_year')) p(period)
  CROSS JOIN (VALUES ('app'), ('sales'), ('total')) c(channel)
),
anch_all AS (SELECT period, channel, uid, source_orders, amt FROM anchors
             UNION ALL SELECT period, 'total', uid, source_orders, amt FROM anchors),
s AS (SELECT period, channel, count(*) AS source_users, sum(source_orders) AS source_orders,
             CAST(sum(amt) AS DOUBLE) AS source_amount FROM anch_all GROUP BY 1, 2)
"""

# Reference SQL for deposit-to-tail conversion of the summer 2026 campaign.
DEPOSIT_CONVERSION_SQL = _SRC_PARTS.format(kind="deposit") + """,
tails AS (
  SELECT c.period, a.channel, c.uid, c.order_id, c.line_amount
  FROM camp c JOIN anchors a ON a.period = c.period AND a.uid = c.uid
  WHERE c.paid_time > a.anchor
    AND NOT EXISTS (SELECT 1 FROM src WHERE src.period = c.period AND src.order_id = c.order_id)
),
t_all AS (SELECT * FROM tails UNION ALL SELECT period, 'total', uid, order_id, line_amount FROM tails),
t AS (SELECT period, channel, count(DISTINCT uid) AS tail_users, count(DISTINCT order_id) AS tail_orders,
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS tail_revenue FROM t_all GROUP BY 1, 2)
SELECT g.period, g.channel, coalesce(s.source_users, 0) AS source_users, coalesce(s.source_orders, 0) AS source_orders,
       coalesce(s.source_amount, 0) AS source_amount, coalesce(t.tail_users, 0) AS tail_users,
       coalesce(t.tail_orders, 0) AS tail_orders, coalesce(t.tail_revenue, 0) AS tail_revenue,
       CASE WHEN coalesce(s.source_users, 0) <> 0 THEN coalesce(t.tail_users, 0) / s.source_users END AS tail_rate,
       coalesce(s.source_users, 0) - coalesce(t.tail_users, 0) AS unconverted_users
FROM grid g LEFT JOIN s ON s.period = g.period AND s.channel = g.channel
LEFT JOIN t ON t.period = g.period AND t.channel = g.channel
"""

# Reference SQL for lead-in (reservoir) conversion and upgrade of the summer 2026 campaign.
RESERVOIR_CONVERSION_SQL = _SRC_PARTS.format(kind="reservoir") + """,
conv AS (
  SELECT c.period, a.channel, c.uid, c.line_amount,
         CASE WHEN c.list_price >= 498 AND c.list_price < 499 THEN 'p498'
              WHEN c.category_l1 IN ('bundle', 'family_pack') THEN 'bundle' ELSE 'other' END AS cls
  FROM camp c JOIN anchors a ON a.period = c.period AND a.uid = c.uid
  WHERE c.paid_time > a.anchor
),
c_all AS (SELECT * FROM conv UNION ALL SELECT period, 'total', uid, line_amount, cls FROM conv),
t AS (SELECT period, channel, count(DISTINCT uid) AS converted_users,
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS converted_revenue,
             count(DISTINCT uid) FILTER (WHERE cls = 'bundle') AS upgraded_users,
             CAST(sum(CAST(line_amount AS DECIMAL(18,2))) FILTER (WHERE cls = 'bundle') AS DOUBLE) AS upgrade_revenue
      FROM c_all GROUP BY 1, 2)
SELECT g.period, g.channel, coalesce(s.source_users, 0) AS source_users,
       coalesce(t.converted_users, 0) AS converted_users, coalesce(t.converted_revenue, 0) AS converted_revenue,
       CASE WHEN coalesce(s.source_users, 0) <> 0 THEN coalesce(t.converted_users, 0) / s.source_users END
         AS conversion_rate,
       coalesce(t.upgraded_users, 0) AS upgraded_users, coalesce(t.upgrade_revenue, 0) AS upgrade_revenue,
       CASE WHEN coalesce(s.source_users, 0) <> 0 THEN coalesce(t.upgraded_users, 0) / s.source_users END
         AS upgrade_rate
FROM grid g LEFT JOIN s ON s.period = g.period AND s.channel = g.channel
LEFT JOIN t ON t.period = g.period AND t.channel = g.channel
"""

# Reference SQL for upgrades of lead-in buyers by activity in the summer 2026 campaign.
RESERVOIR_ACTIVITY_SPLIT_SQL = _SRC_PARTS.format(kind="reservoir") + """,
up AS (
  SELECT c.period, c.uid, sum(CAST(c.line_amount AS DECIMAL(18,2))) AS revenue
  FROM camp c JOIN anchors a ON a.period = c.period AND a.uid = c.uid
  WHERE c.paid_time > a.anchor AND c.category_l1 IN ('bundle', 'family_pack')
    AND NOT (c.list_price >= 498 AND c.list_price < 499)
  GROUP BY 1, 2),
act AS (SELECT DISTINCT CASE WHEN day >= 20260701 THEN 'current' ELSE 'last_year' END AS period, trim(user_id) AS uid
        FROM activity_day WHERE day BETWEEN 20260701 AND 20260831 OR day BETWEEN 20250701 AND 20250831),
u AS (SELECT a.period, a.channel, CASE WHEN act.uid IS NULL THEN 'inactive' ELSE 'active' END AS activity, a.uid,
             up.uid AS upgraded, up.revenue
      FROM anch_all a LEFT JOIN act ON act.period = a.period AND act.uid = a.uid
      LEFT JOIN up ON up.period = a.period AND up.uid = a.uid)
SELECT g.period, g.channel, k.activity, count(u.uid), count(u.upgraded), coalesce(CAST(sum(u.revenue) AS DOUBLE), 0),
       count(u.upgraded) / nullif(count(u.uid), 0)
FROM grid g CROSS JOIN (VALUES ('active'), ('inactive')) k(activity)
LEFT JOIN u ON u.period = g.period AND u.channel = g.channel AND u.activity = k.activity
GROUP BY 1, 2, 3
"""


def cohort_segments(lines: DataFrame, activity: DataFrame, req: CampaignRequest, kind: str = "deposit",
                    source_kind: str | None = None, history: DataFrame | None = None) -> DataFrame:
    """A pre-sale cohort's conversion by layer x stage (every pair of the grid), per period and channel.

    The cohort and its later orders are reduced to one row per period and user
    first; labels come from the user's activity in the period (users without
    activity are 'unmapped' and 'unknown'). Deposit tails exclude source orders,
    lead-in conversions do not. Each conversion also counts under its
    exclusive class (p498, bundle, other); bundle buyers are the upgrades.
    """
    from cohortica.functions.labels import STAGES
    from cohortica.plans.review.common import ALL_LAYERS, densify_cells, expand_layers, period_labels

    windows = [(p, req.source_window(source_kind or kind, p)) for p in req.periods]
    src = source_lines(lines if history is None else history, kind, windows)
    anchors = cohort_anchors(src)
    later = later_lines(lines, req, anchors, src if kind == "deposit" else None).withColumn("cls", flow_class())
    dec = F.col("line_amount").cast("decimal(18,2)")
    classes = ("p498", "bundle", "other")
    per_user = later.groupBy("period", "uid").agg(
        F.count_distinct("order_id").alias("conv_orders"), F.sum(dec).alias("conv_rev"),
        *[F.max(F.col("cls") == c).alias(f"_{c}") for c in classes],
        *[F.sum(F.when(F.col("cls") == c, dec)).alias(f"{c}_rev") for c in classes],
    )
    labels = period_labels(activity, req)
    users = (
        anchors.join(per_user, ["period", "uid"], "left").join(labels, ["period", "uid"], "left")
        .withColumn("layer", F.coalesce("layer", F.lit("unmapped")))
        .withColumn("stage", F.coalesce("stage", F.lit("unknown")))
        .withColumn("channel", F.explode(F.array(F.col("cohort_channel"), F.lit("total"))))
    )
    users = expand_layers(users)
    g = users.groupBy("period", "channel", "layer", "stage").agg(
        F.count("*").alias("source_users"), F.sum("source_orders").alias("source_orders"),
        F.sum("source_amount").alias("source_amount"),
        F.count("conv_orders").alias("converted_users"), F.sum("conv_orders").alias("converted_orders"),
        F.sum("conv_rev").alias("converted_revenue"),
        *[F.count_if(F.col(f"_{c}")).alias(f"{c}_users") for c in classes],
        *[F.sum(f"{c}_rev").alias(f"{c}_revenue") for c in classes],
    )
    cells = [(p, c, layer, st) for p in req.periods for c in CHANNELS for layer in ALL_LAYERS for st in STAGES]
    counts = ["source_users", "source_orders", "converted_users", "converted_orders",
              *[f"{c}_users" for c in classes]]
    g = densify_cells(g, cells, ["period", "channel", "layer", "stage"], counts)
    money = ["source_amount", "converted_revenue", *[f"{c}_revenue" for c in classes]]
    return g.select(
        "period", "channel", F.lit("layer_x_stage").alias("dimension"), "layer", "stage",
        *[F.col(c).cast("bigint").alias(c) for c in counts[:4]],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in money[:2]],
        div_or_null("converted_users", "source_users").alias("conversion_rate"),
        (F.col("source_users") - F.col("converted_users")).cast("bigint").alias("unconverted_users"),
        *[F.col(f"{c}_users").cast("bigint").alias(f"{c}_users") for c in classes],
        *[F.coalesce(F.col(f"{c}_revenue").cast("double"), F.lit(0.0)).alias(f"{c}_revenue") for c in classes],
        div_or_null("bundle_users", "source_users").alias("upgrade_rate"),
    )


def review_deposit_segments_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_segments(t.order_lines, t.activity_day, SUMMER_2026, "deposit")


def review_reservoir_segments_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort_segments(t.order_lines, t.activity_day, SUMMER_2026, "reservoir", source_kind="deposit")
