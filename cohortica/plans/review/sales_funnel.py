"""Campaign review: the telesales funnel of active users by layer and stage.

Steps are nested per user: active in the period (per channel and in total), lead claimed in the period
(claim day = first claimed lead's day), called on or after the claim day,
validly connected or not. Purchases are counted after three anchors: the
claim day (paid day on or after it), the first valid connection (paid
strictly after it) and, for users never connected, the first call (paid
strictly after it). A purchase counts wherever it was made, so an app user who buys from a salesperson is
a buyer of the app row, and channels do not add up to the total. High-value users also count under their
child layer. Every step is a per-user fact joined on (period, uid);
the messenger metrics have no source table and are emitted as nulls marked as
missing their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.ids import clean_id
from cohortica.functions.labels import STAGES
from cohortica.functions.ratios import div_or_null
from cohortica.operators.periods import tag_periods
from cohortica.plans.review.common import (
    ALL_LAYERS,
    CHANNELS,
    add_up_labelled,
    densify_cells,
    labelled_audience,
    period_lines,
    period_users,
)
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"
# Metrics the funnel defines but no table feeds; they are null, never 0.
MISSING_SOURCE_METRICS = ("messenger_added_users", "messenger_add_rate")


def funnel_cells(req: CampaignRequest) -> list[tuple]:
    """The fixed grid of the funnel: everyone, each layer, each stage and each layer x stage pair."""
    cuts = ([("all", None, None)] + [("layer", layer, None) for layer in ALL_LAYERS]
            + [("stage", None, st) for st in STAGES] + [("layer_x_stage", layer, st) for layer in ALL_LAYERS
                                                         for st in STAGES])
    return [(p, c, *cut) for p in req.periods for c in CHANNELS for cut in cuts]


def sales_funnel(activity: DataFrame, leads: DataFrame, calls: DataFrame, lines: DataFrame,
                 req: CampaignRequest) -> DataFrame:
    windows = req.period_windows()
    audience = labelled_audience(period_users(activity, req)).drop("amt")
    claims = (
        tag_periods(leads.where(F.col("worker_id").isNotNull()), "created_at", windows)
        .select("period", clean_id("user_id").alias("uid"), "created_at").where(F.col("uid").isNotNull())
        .groupBy("period", "uid").agg(F.to_date(F.min("created_at")).alias("claim_day"))
    )
    # Of a user's calls only the earliest matter, so copies of a call change nothing.
    call_rows = (
        tag_periods(calls, "call_created_at", windows)
        .select("period", clean_id("user_id").alias("uid"), "call_created_at", "is_valid_connect")
        .where(F.col("uid").isNotNull())
        .join(claims, ["period", "uid"])
        .where(F.to_date("call_created_at") >= F.col("claim_day"))
    )
    called = call_rows.groupBy("period", "uid").agg(
        F.min("call_created_at").alias("first_call"),
        F.min(F.when(F.col("is_valid_connect") == 1, F.col("call_created_at"))).alias("first_connect"),
    )
    orders = period_lines(lines, req, []).select("period", "uid", "order_id", "paid_time", "line_amount")
    steps = claims.join(called, ["period", "uid"], "left")
    o = orders.join(steps, ["period", "uid"])
    after_claim = F.to_date("paid_time") >= F.col("claim_day")
    after_connect = F.col("first_connect").isNotNull() & (F.col("paid_time") > F.col("first_connect"))
    after_call = (F.col("first_connect").isNull() & F.col("first_call").isNotNull()
                  & (F.col("paid_time") > F.col("first_call")))
    amt = F.col("line_amount").cast(DEC)
    bought = o.groupBy("period", "uid").agg(
        F.sum(F.when(after_claim, amt)).alias("claim_rev"), F.sum(F.when(after_connect, amt)).alias("connect_rev"),
        F.sum(F.when(after_call, amt)).alias("call_rev"),
        F.count_distinct(F.when(after_claim, F.col("order_id"))).alias("claim_orders"),
    )
    # Steps are per user; a user counts in each channel they were active in, and in the total.
    u = audience.join(steps.join(bought, ["period", "uid"], "left"), ["period", "uid"], "left")
    sets = [["period", "channel", "is_child"], ["period", "channel", "layer"],
            ["period", "channel", "is_child", "stage"], ["period", "channel", "layer", "stage"]]
    g = add_up_labelled(u, sets, [
        F.count("*").alias("active_users"), F.count("claim_day").alias("claimed_users"),
        F.count("first_call").alias("called_users"), F.count("first_connect").alias("connected_users"),
        F.count_if(F.col("claim_rev").isNotNull()).alias("claim_buyers"), F.sum("claim_rev").alias("claim_rev"),
        F.sum("claim_orders").alias("claim_orders"),
        F.count_if(F.col("connect_rev").isNotNull()).alias("connect_buyers"), F.sum("connect_rev").alias("connect_rev"),
        F.count_if(F.col("call_rev").isNotNull()).alias("call_buyers"), F.sum("call_rev").alias("call_rev"),
    ])
    dim = (F.when((F.col("_gl") == 0) & (F.col("_gs") == 0), F.lit("layer_x_stage"))
           .when(F.col("_gl") == 0, F.lit("layer")).when(F.col("_gs") == 0, F.lit("stage")).otherwise(F.lit("all")))
    g = g.withColumn("dimension", dim).drop("_gl", "_gs", "is_child")
    counts = ["active_users", "claimed_users", "called_users", "connected_users", "claim_buyers", "connect_buyers",
              "call_buyers", "claim_orders"]
    g = densify_cells(g, funnel_cells(req), ["period", "channel", "dimension", "layer", "stage"], counts)

    def rev(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("double")

    not_connected = F.col("called_users") - F.col("connected_users")
    return g.select(
        "period", "channel", "dimension", "layer", "stage",
        F.col("active_users").cast("bigint"), F.col("claimed_users").cast("bigint"),
        F.col("called_users").cast("bigint"), F.col("connected_users").cast("bigint"),
        not_connected.cast("bigint").alias("not_connected_users"),
        div_or_null("claimed_users", "active_users").alias("claim_rate"),
        div_or_null("connected_users", "called_users").alias("connect_rate"),
        F.col("claim_buyers").cast("bigint"), div_or_null("claim_buyers", "claimed_users").alias("claim_buy_rate"),
        rev("claim_rev").alias("claim_revenue"), div_or_null(rev("claim_rev"), "claim_buyers").alias("claim_aov"),
        div_or_null(rev("claim_rev"), "claimed_users").alias("claim_arpu"),
        F.coalesce("claim_orders", F.lit(0)).cast("bigint").alias("claim_orders"),
        F.col("connect_buyers").cast("bigint"),
        div_or_null("connect_buyers", "connected_users").alias("connect_buy_rate"),
        rev("connect_rev").alias("connect_revenue"),
        div_or_null(rev("connect_rev"), "connect_buyers").alias("connect_aov"),
        div_or_null(rev("connect_rev"), "connected_users").alias("connect_arpu"),
        F.col("call_buyers").cast("bigint"), div_or_null("call_buyers", not_connected).alias("call_buy_rate"),
        rev("call_rev").alias("call_revenue"), div_or_null(rev("call_rev"), "call_buyers").alias("call_aov"),
        div_or_null(rev("call_rev"), not_connected).alias("call_arpu"),
        *[F.lit(None).cast("double").alias(m) for m in MISSING_SOURCE_METRICS],
    )


def review_sales_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales_funnel(t.activity_day, t.leads, t.calls, t.order_lines, SUMMER_2026)
