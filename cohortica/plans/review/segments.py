"""Campaign review: user segments (layer, stage, pairs) and product structure, per period and channel.

Both modules join per-user facts (activity money, bundle or tagged orders) to
per-user labels and aggregate all their cuts in one grouping-sets pass. A
high-value user is counted under 'high_value' and under its child layer; cuts
without the layer skip the child copies so nobody counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.labels import PRODUCT_TAGS, STAGES, is_bundle, product_tag_array
from cohortica.functions.ratios import div_or_null
from cohortica.plans.review.common import (
    ALL_LAYERS,
    CHANNELS,
    add_up_labelled,
    densify_cells,
    labelled_audience,
    period_lines,
    period_users,
    with_total_channel,
)
from cohortica.sources.tables import Tables

DEC = "decimal(18,2)"


def _cut(has_layer, has_stage) -> F.Column:
    return (F.when(has_layer & has_stage, F.lit("layer_x_stage")).when(has_layer, F.lit("layer"))
            .otherwise(F.lit("stage")))


def segment_cells(req: CampaignRequest) -> list[tuple]:
    """The fixed grid of the segment module: every layer, every stage and every layer x stage pair."""
    cuts = ([("layer", layer, None) for layer in ALL_LAYERS] + [("stage", None, st) for st in STAGES]
            + [("layer_x_stage", layer, st) for layer in ALL_LAYERS for st in STAGES])
    return [(p, c, *cut) for p in req.periods for c in CHANNELS for cut in cuts]


def user_segments(activity: DataFrame, lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Activity and bundle metrics by layer, stage and layer x stage, per period and channel."""
    aud = labelled_audience(period_users(activity, req))
    bundles = with_total_channel(period_lines(lines, req, ["category_l1"]).where(is_bundle()))
    per_user_bundle = bundles.groupBy("period", "uid", "channel").agg(
        F.count_distinct("order_id").alias("b_orders"), F.sum(F.col("line_amount").cast(DEC)).alias("b_rev"))
    by_channel = per_user_bundle.groupBy("period", "uid").agg(F.map_from_entries(F.collect_list(
        F.struct("channel", F.struct("b_orders", "b_rev")))).alias("_bundles"))
    # Bundle orders count only for users active in that channel (left join from the audience).
    base = aud.join(by_channel, ["period", "uid"], "left").withColumn(
        "_bundle", F.try_element_at("_bundles", F.col("channel"))).select(*aud.columns, "_bundle.*")
    sets = [["period", "channel", "layer"], ["period", "channel", "is_child", "stage"],
            ["period", "channel", "layer", "stage"]]
    g = add_up_labelled(base, sets, [
        F.count("*").alias("active_users"), F.count_if(F.col("amt") > 0).alias("payers"),
        F.sum("amt").alias("paid"), F.count_if(F.col("b_orders") > 0).alias("bundle_buyers"),
        F.sum("b_orders").alias("bundle_orders"), F.sum("b_rev").alias("bundle_rev"),
    ])
    g = g.withColumn("dimension", _cut(F.col("_gl") == 0, F.col("_gs") == 0)).select(
        "period", "channel", "dimension", "layer", "stage", "active_users", "payers", "paid", "bundle_buyers",
        "bundle_orders", "bundle_rev")
    g = densify_cells(g, segment_cells(req), ["period", "channel", "dimension", "layer", "stage"],
                      ["active_users", "payers", "bundle_buyers", "bundle_orders"])
    totals = aud.groupBy("period", "channel").agg(
        F.count("*").alias("t_active"), F.count_if(F.col("amt") > 0).alias("t_payers"), F.sum("amt").alias("t_paid"))
    out = g.join(F.broadcast(totals), ["period", "channel"], "left")
    paid = F.coalesce(F.col("paid"), F.lit(0)).cast("double")
    brev = F.coalesce(F.col("bundle_rev"), F.lit(0)).cast("double")
    return out.select(
        "period", "channel", "dimension", "layer", "stage",
        F.col("active_users").cast("bigint"), F.col("payers").cast("bigint"), paid.alias("paid_amount"),
        div_or_null("payers", "active_users").alias("conversion"), div_or_null(paid, "payers").alias("aov"),
        div_or_null(paid, "active_users").alias("arpu"),
        div_or_null("active_users", "t_active").alias("active_share"),
        div_or_null("payers", "t_payers").alias("payer_share"),
        div_or_null(paid, F.col("t_paid").cast("double")).alias("amount_share"),
        F.col("bundle_buyers").cast("bigint"), F.coalesce("bundle_orders", F.lit(0)).cast("bigint").alias("bundle_orders"),
        brev.alias("bundle_revenue"), div_or_null("bundle_buyers", "active_users").alias("bundle_conversion"),
        div_or_null(brev, "bundle_buyers").alias("bundle_aov"), div_or_null(brev, "active_users").alias("bundle_arpu"),
    )


ALL_PRODUCTS = "all"


def _cell_key(dimension: str = "dimension") -> F.Column:
    return F.concat_ws("|", F.col("period"), F.col("channel"), F.col(dimension), F.coalesce("layer", F.lit("")),
                       F.coalesce("stage", F.lit("")))


def product_cells(req: CampaignRequest) -> list[tuple]:
    """The fixed grid of the product module: every tag (and all products) alone, by layer and by stage."""
    products = [*PRODUCT_TAGS, ALL_PRODUCTS]
    cuts = ([("product", None, None)] + [("layer_x_product", layer, None) for layer in ALL_LAYERS]
            + [("stage_x_product", None, st) for st in STAGES])
    return [(p, c, d, layer, st, prod) for p in req.periods for c in CHANNELS for d, layer, st in cuts
            for prod in products]


def product_structure(activity: DataFrame, lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Orders, buyers, revenue, shares and rates by product tag, layer x product and stage x product."""
    users = period_users(activity, req)
    tagged = period_lines(lines, req, ["category_l1", "category_l2"]).withColumn(
        "product", F.explode(F.array_union(product_tag_array(), F.array(F.lit(ALL_PRODUCTS)))))
    tagged = with_total_channel(tagged)
    per_user = tagged.groupBy("period", "channel", "uid", "product").agg(
        F.count_distinct("order_id").alias("orders"), F.sum(F.col("line_amount").cast(DEC)).alias("rev"))
    active = F.array_contains(F.col("audience.channel"), F.col("channel"))
    base = (
        per_user.join(users, ["period", "uid"], "left")
        .withColumn("_active", F.when(active, F.lit(True)))
        .withColumn("layer", F.coalesce("layer", F.lit("unmapped")))
        .withColumn("stage", F.coalesce("stage", F.lit("unknown")))
    )
    sets = [["period", "channel", "is_child", "product"], ["period", "channel", "layer", "product"],
            ["period", "channel", "is_child", "stage", "product"]]
    g = add_up_labelled(base, sets, [
        F.sum("orders").alias("orders"), F.count("*").alias("buyers"), F.count("_active").alias("active_buyers"),
        F.sum("rev").alias("rev"),
    ], ("product",))
    dim = (F.when(F.col("_gl") == 0, F.lit("layer_x_product")).when(F.col("_gs") == 0, F.lit("stage_x_product"))
           .otherwise(F.lit("product")))
    g = g.withColumn("dimension", dim).select("period", "channel", "dimension", "layer", "stage", "product",
                                              "orders", "buyers", "active_buyers", "rev")
    g = densify_cells(g, product_cells(req), ["period", "channel", "dimension", "layer", "stage", "product"],
                      ["orders", "buyers", "active_buyers"])
    # Each cell has one row per product of the grid; its row of all products is what shares refer to.
    cell = W.partitionBy("_cell")
    g = g.withColumn("_cell", _cell_key()).withColumns({
        whole: F.max(F.when(F.col("product") == ALL_PRODUCTS, F.col(part))).over(cell)
        for whole, part in (("c_orders", "orders"), ("c_buyers", "buyers"), ("c_rev", "rev"))})
    sets = [["period", "channel", "is_child"], ["period", "channel", "layer"], ["period", "channel", "is_child", "stage"]]
    a = add_up_labelled(labelled_audience(users), sets, [F.count("*").alias("active_users")])
    a = a.withColumn("dimension", F.when(F.col("_gl") == 0, F.lit("layer_x_product"))
                     .when(F.col("_gs") == 0, F.lit("stage_x_product")).otherwise(F.lit("product")))
    a = a.select(_cell_key().alias("_cell"), "active_users")
    out = g.join(a, "_cell", "left")
    rev = F.coalesce(F.col("rev"), F.lit(0)).cast("double")
    return out.select(
        "period", "channel", "dimension", "layer", "stage", "product",
        F.col("orders").cast("bigint"), F.col("buyers").cast("bigint"), F.col("active_buyers").cast("bigint"),
        F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"), rev.alias("revenue"),
        div_or_null("orders", "c_orders").alias("order_share"), div_or_null("buyers", "c_buyers").alias("buyer_share"),
        div_or_null(rev, F.col("c_rev").cast("double")).alias("revenue_share"),
        div_or_null("active_buyers", "active_users").alias("conversion"), div_or_null(rev, "buyers").alias("aov"),
        div_or_null(rev, "active_users").alias("arpu"),
    )


def review_user_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return user_segments(t.activity_day, t.order_lines, SUMMER_2026)


def review_product_structure_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_structure(t.activity_day, t.order_lines, SUMMER_2026)
