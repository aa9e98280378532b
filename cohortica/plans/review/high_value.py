"""Campaign review: the high-value pool, its activity, purchases and bundle renewal.

The pool of a period is every user whose strategy tag in the period's start
month names a high-value child layer. Channel and stage come from the user's
last valid order before the period starts; users without one appear only in
the total. Three cuts per period and channel: child layer (with the whole
pool as 'high_value'), stage, and product tag (with 'all'); in the product
cut the bundle metrics sit on the bundle row only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.labels import PRODUCT_TAGS, STAGES, is_bundle, product_tag_array
from cohortica.functions.ratios import div_or_null
from cohortica.plans.labels import best_strategy_tag, last_order_before
from cohortica.plans.review.common import (
    CHANNELS,
    HIGH_VALUE,
    HIGH_VALUE_CHILDREN,
    densify_cells,
    is_prepared,
    period_lines,
    period_rows,
)
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"
ALL = "all"
# Bundle metrics of the product cut exist on the bundle row only.
PRODUCT_ONLY_ON_BUNDLE = ("bundle_buyers", "bundle_orders", "bundle_revenue", "bundle_rate")


def high_value_cells(req: CampaignRequest) -> list[tuple]:
    """The fixed grid: the pool and each child layer, each stage, and each product tag with all products."""
    values = ([("layer", HIGH_VALUE)] + [("layer", c) for c in HIGH_VALUE_CHILDREN]
              + [("stage", s) for s in STAGES] + [("product", p) for p in (*PRODUCT_TAGS, ALL)])
    return [(p, c, d, v) for p in req.periods for c in CHANNELS for d, v in values]


def high_value_pool(activity: DataFrame, lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """(period, uid, child, channel, stage) for the pool of each period.

    ``lines`` must hold the whole order history: the last order before a period
    can be arbitrarily old.
    """
    parts = []
    for period, w in req.period_windows():
        tags = best_strategy_tag(activity, w.start.replace(day=1)).where(F.col("high_value_child").isNotNull())
        pool = tags.select(F.col("user_id").alias("uid"), F.col("high_value_child").alias("child"))
        last = last_order_before(lines, dt.datetime.combine(w.start, dt.time()), users=pool).select(
            F.col("user_id").alias("uid"), "channel", "stage")
        parts.append(pool.join(last, "uid", "left").withColumn("period", F.lit(period)))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("stage", F.coalesce("stage", F.lit("unknown")))


def _channels(df: DataFrame) -> DataFrame:
    """Users with a channel count there and in the total; users without one only in the total."""
    chans = F.when(F.col("channel").isNotNull(), F.array(F.col("channel"), F.lit("total"))).otherwise(
        F.array(F.lit("total")))
    return df.withColumn("channel", F.explode(chans))


def high_value(activity: DataFrame, lines: DataFrame, req: CampaignRequest,
               history: DataFrame | None = None, pool: DataFrame | None = None) -> DataFrame:
    """The module; ``history`` is the whole order line table when ``lines`` is only the periods' slice.

    ``pool`` is the result of :func:`high_value_pool`; it must be given when ``activity`` is prepared, since tags come
    from whole months.
    """
    if pool is None:
        pool = high_value_pool(activity, lines if history is None else history, req)
    rows = activity if is_prepared(activity) else period_rows(activity, req, [])
    active = rows.select("period", "uid").distinct().withColumn("_active", F.lit(True))
    valid = period_lines(lines, req, ["category_l1", "category_l2"])
    all_rev = valid.withColumn("channel", F.explode(F.array(F.col("channel"), F.lit("total")))).groupBy(
        "period", "channel").agg(F.sum(F.col("line_amount").cast(DEC)).alias("channel_rev"))
    bought = valid.join(pool.select("period", "uid"), ["period", "uid"], "left_semi").withColumn(
        "product", F.explode(F.array_union(product_tag_array(), F.array(F.lit(ALL)))))
    per_user = bought.groupBy("period", "uid", "product").agg(
        F.count_distinct("order_id").alias("orders"), F.sum(F.col("line_amount").cast(DEC)).alias("rev"),
        F.count_distinct(F.when(is_bundle(), F.col("order_id"))).alias("b_orders"),
        F.sum(F.when(is_bundle(), F.col("line_amount").cast(DEC))).alias("b_rev"),
    )
    users = _channels(pool.join(active, ["period", "uid"], "left"))
    every = per_user.where(F.col("product") == ALL).drop("product")
    u = users.join(every, ["period", "uid"], "left")
    metrics = [
        F.count("*").alias("pool_users"), F.count("_active").alias("active_users"),
        F.count_if(F.col("orders") > 0).alias("buyers"), F.sum("orders").alias("orders"), F.sum("rev").alias("rev"),
        F.count_if(F.col("b_orders") > 0).alias("bundle_buyers"), F.sum("b_orders").alias("bundle_orders"),
        F.sum("b_rev").alias("bundle_rev"),
    ]
    cuts = u.groupingSets([["period", "channel"], ["period", "channel", "child"], ["period", "channel", "stage"]],
                          "period", "channel", "child", "stage").agg(
        *metrics, F.grouping("child").alias("_gc"), F.grouping("stage").alias("_gs"))
    cuts = cuts.select(
        "period", "channel",
        F.when(F.col("_gs") == 0, F.lit("stage")).otherwise(F.lit("layer")).alias("dimension"),
        F.when(F.col("_gs") == 0, F.col("stage")).when(F.col("_gc") == 0, F.col("child"))
        .otherwise(F.lit(HIGH_VALUE)).alias("value"),
        *[F.col(c) for c in ("pool_users", "active_users", "buyers", "orders", "rev", "bundle_buyers",
                             "bundle_orders", "bundle_rev")],
    )
    sizes = u.groupBy("period", "channel").agg(F.count("*").alias("pool_users"),
                                               F.count("_active").alias("active_users"))
    prod = users.select("period", "uid", "channel").join(per_user, ["period", "uid"]).groupBy(
        "period", "channel", "product").agg(
        F.count("*").alias("buyers"), F.sum("orders").alias("orders"), F.sum("rev").alias("rev"),
        F.count_if(F.col("b_orders") > 0).alias("bundle_buyers"), F.sum("b_orders").alias("bundle_orders"),
        F.sum("b_rev").alias("bundle_rev"))
    on_bundle = F.col("product") == "bundle"
    prod = prod.join(sizes, ["period", "channel"], "left").select(
        "period", "channel", F.lit("product").alias("dimension"), F.col("product").alias("value"),
        "pool_users", "active_users", "buyers", "orders", "rev",
        *[F.when(on_bundle, F.col(c)).alias(c) for c in ("bundle_buyers", "bundle_orders", "bundle_rev")],
    )
    counts = ["pool_users", "active_users", "buyers"]
    dense = densify_cells(cuts.unionByName(prod), high_value_cells(req), ["period", "channel", "dimension", "value"],
                          counts)
    # Product rows of an empty cell still carry the channel's pool size.
    dense = dense.join(sizes.select("period", "channel", F.col("pool_users").alias("_pool"),
                                    F.col("active_users").alias("_active")), ["period", "channel"], "left")
    dense = dense.withColumn("pool_users", F.when(F.col("dimension") == "product", F.coalesce("_pool", F.lit(0)))
                             .otherwise(F.col("pool_users"))).withColumn(
        "active_users", F.when(F.col("dimension") == "product", F.coalesce("_active", F.lit(0)))
        .otherwise(F.col("active_users"))).drop("_pool", "_active")
    dense = dense.withColumn("bundle_buyers", F.when((F.col("dimension") != "product") | (F.col("value") == "bundle"),
                                                     F.coalesce("bundle_buyers", F.lit(0))))
    out = dense.join(F.broadcast(all_rev), ["period", "channel"], "left")
    rev = F.coalesce(F.col("rev"), F.lit(0)).cast("double")
    defined = F.col("bundle_buyers").isNotNull()
    brev = F.when(defined, F.coalesce(F.col("bundle_rev").cast("double"), F.lit(0.0)))
    return out.select(
        "period", "channel", "dimension", "value",
        F.col("pool_users").cast("bigint"), F.col("active_users").cast("bigint"), F.col("buyers").cast("bigint"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), rev.alias("revenue"),
        div_or_null("buyers", "pool_users").alias("conversion"), div_or_null(rev, "buyers").alias("aov"),
        div_or_null(rev, "pool_users").alias("arpu"),
        div_or_null(rev, F.col("channel_rev").cast("double")).alias("revenue_share"),
        F.col("bundle_buyers").cast("bigint"),
        F.when(defined, F.coalesce("bundle_orders", F.lit(0))).cast("bigint").alias("bundle_orders"),
        brev.alias("bundle_revenue"), F.when(defined, div_or_null("bundle_buyers", "pool_users")).alias("bundle_rate"),
    )


def review_high_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return high_value(t.activity_day, t.order_lines, SUMMER_2026)
