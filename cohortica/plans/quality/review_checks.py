"""Data-quality checks of review results. Checks report and never repair.

Status is 'passed', 'warning' or 'failed'; numeric comparisons allow an
absolute 0.01. The first group checks one module's wide table with its own
finding columns; the second group works on the paired metric table of a
review run (module, channel, segment, metric, current and last-year value)
and returns uniform finding rows, so a run can union them all. Metric kinds
come from an explicit catalog, not from metric names.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.functions.labels import LAYERS
from cohortica.operators.joins import attach_one_row
from cohortica.plans import kpi
from cohortica.plans.review import active_efficiency, cohort_conversion, overview, segments
from cohortica.sources.tables import Tables

TOLERANCE = 0.01

EFFICIENCY_COUNTS = ("active_users", "payers", "paid_amount")
EFFICIENCY_RATIOS = ("conversion", "aov", "arpu", "active_share", "payer_share", "amount_share")


def _status(bad: Column, when_bad: str = "failed") -> Column:
    return F.when(bad, F.lit(when_bad)).otherwise(F.lit("passed"))


def _not_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


# --- checks of one module's wide table ------------------------------------------------------

def check_numeric_values(eff: DataFrame) -> DataFrame:
    """Non-finite or negative values, and nulls on count or amount columns, of the activity efficiency module."""
    cols = list(EFFICIENCY_COUNTS + EFFICIENCY_RATIOS)
    long = eff.select("period", "channel", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["period", "channel"], cols, "metric", "value")
    v = F.col("value")
    reason = (
        F.when(v.isNotNull() & _not_finite(v), F.lit("not_finite"))
        .when(v < 0, F.lit("negative"))
        .when(v.isNull() & F.col("metric").isin(*EFFICIENCY_COUNTS), F.lit("missing"))
    )
    return long.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "period", "channel", "metric", "reason", F.lit("failed").alias("status"))


def check_channel_sum(ov: DataFrame) -> DataFrame:
    """total = app + sales for revenue and orders; a buyer difference (people in both channels) only warns."""
    metrics = ["revenue", "orders", "buyers"]
    long = ov.select("period", "channel", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["period", "channel"], metrics, "metric", "value")
    g = long.groupBy("period", "metric").agg(
        F.max(F.when(F.col("channel") == "total", F.col("value"))).alias("actual"),
        F.count_if(F.col("channel") == "total").alias("_has_total"),
        F.sum(F.when(F.col("channel").isin("app", "sales"), F.col("value")).otherwise(0.0)).alias("expected"),
    ).where(F.col("_has_total") > 0)
    diff = F.col("actual") - F.col("expected")
    bad = F.abs(diff) > TOLERANCE
    status = F.when(F.col("metric") == "buyers", _status(bad, "warning")).otherwise(_status(bad))
    return g.select("period", "metric", "actual", "expected", diff.alias("difference"), status.alias("status"))


RATE_METRICS = ("conversion", "active_share", "payer_share", "amount_share")


def check_rate_range(eff: DataFrame, metrics=RATE_METRICS) -> DataFrame:
    """Rates and shares outside [0, 1] beyond the tolerance."""
    long = eff.select("period", "channel", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["period", "channel"], list(metrics), "metric", "actual")
    out = long.where(F.col("actual").isNotNull() & ((F.col("actual") < -TOLERANCE) | (F.col("actual") > 1 + TOLERANCE)))
    return out.select("period", "channel", "metric", "actual", F.lit("failed").alias("status"))


# Ratios of the activity efficiency module and their denominators.
EFFICIENCY_DENOMINATORS = {"conversion": "active_users", "arpu": "active_users", "aov": "payers"}


def check_zero_denominator(eff: DataFrame, ratios: dict[str, str] = EFFICIENCY_DENOMINATORS) -> DataFrame:
    """Where a denominator is 0: a null ratio warns, any number (even 0) fails."""
    parts = []
    for ratio, den in ratios.items():
        parts.append(eff.where(F.col(den) == 0).select(
            "period", "channel", F.lit(ratio).alias("metric"),
            F.when(F.col(ratio).isNull(), F.lit("warning")).otherwise(F.lit("failed")).alias("status")))
    return reduce(DataFrame.unionByName, parts)


def check_conservation(deposit: DataFrame) -> DataFrame:
    """Depositors equal tail users plus unconverted users."""
    actual = F.col("source_users").cast("double")
    expected = (F.col("tail_users") + F.col("unconverted_users")).cast("double")
    return deposit.select("period", "channel", actual.alias("actual"), expected.alias("expected"),
                          (actual - expected).alias("difference"),
                          _status(F.abs(actual - expected) > TOLERANCE).alias("status"))


def check_daily_series(daily: DataFrame, report_day: dt.date,
                       money=("app_revenue", "sales_revenue", "revenue", "cum_revenue")) -> DataFrame:
    """The last day is the report day, the running revenue never falls, nothing is negative."""
    from pyspark.sql.window import Window as W

    # The series has one row per day, so ordering it in one window is bounded by the calendar.
    prev = F.lag("cum_revenue").over(W.orderBy("day"))
    flagged = daily.select(
        "day", (prev.isNotNull() & (F.col("cum_revenue") < prev)).alias("_falls"),
        reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in money]).alias("_neg"))
    agg = flagged.agg(F.max("day").alias("_last"), F.count_if("_falls").alias("_falls"),
                      F.count_if("_neg").alias("_neg"))
    last_bad = F.coalesce(F.col("_last") != F.lit(report_day), F.lit(True))
    rows = F.array(
        F.struct(F.lit("last_day").alias("check_id"), last_bad.cast("bigint").alias("failures")),
        F.struct(F.lit("cumulative_monotone").alias("check_id"), F.col("_falls").cast("bigint").alias("failures")),
        F.struct(F.lit("non_negative").alias("check_id"), F.col("_neg").cast("bigint").alias("failures")),
    )
    out = agg.select(F.explode(rows).alias("r")).select("r.*")
    return out.select("check_id", _status(F.col("failures") > 0).alias("status"), "failures")


def deposit_destinations(lines: DataFrame, req: CampaignRequest) -> DataFrame:
    """Tail users of the deposit cohort and how many bought each destination class (p498, bundle, other)."""
    from cohortica.functions.labels import flow_class
    from cohortica.plans.review.overview import with_total

    windows = [(p, req.source_window("deposit", p)) for p in req.periods]
    src = cohort_conversion.source_lines(lines, "deposit", windows)
    anchors = cohort_conversion.cohort_anchors(src)
    tails = cohort_conversion.later_lines(lines, req, anchors, src).withColumn(
        "channel", F.col("cohort_channel")).withColumn("cls", flow_class())
    return with_total(tails, ["period"], [
        F.count_distinct("uid").alias("tail_users"),
        *[F.count_distinct(F.when(F.col("cls") == c, F.col("uid"))).alias(f"{c}_users") for c in
          ("p498", "bundle", "other")],
    ])


def check_destination_overlap(dest: DataFrame) -> DataFrame:
    """Warn where users over the three destination classes differ from tail users (a user can buy several)."""
    expected = F.col("p498_users") + F.col("bundle_users") + F.col("other_users")
    return dest.select("period", "channel", F.col("tail_users").cast("double").alias("actual"),
                       expected.cast("double").alias("expected"),
                       (F.col("tail_users") - expected).cast("double").alias("difference"),
                       _status(F.col("tail_users") != expected, "warning").alias("status"))


def check_dimension_sum(seg: DataFrame, eff: DataFrame, metrics=("active_users", "payers", "paid_amount")) -> DataFrame:
    """Parent layers, and stages, of the segment module add up to the activity efficiency totals."""
    parents = F.col("layer").isin(*LAYERS)
    cut = F.when((F.col("dimension") == "layer") & parents, F.lit("layer")).when(
        F.col("dimension") == "stage", F.lit("stage"))
    sums = seg.withColumn("_cut", cut).where(F.col("_cut").isNotNull()).groupBy("period", "channel", "_cut").agg(
        *[F.sum(m).cast("double").alias(m) for m in metrics])
    long = sums.unpivot(["period", "channel", "_cut"], list(metrics), "metric", "actual")
    tot = eff.select("period", "channel", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["period", "channel"], list(metrics), "metric", "expected")
    out = long.join(tot, ["period", "channel", "metric"], "left")
    diff = F.col("actual") - F.coalesce("expected", F.lit(0.0))
    return out.select("period", "channel", F.col("_cut").alias("dimension"), "metric", "actual", "expected",
                      diff.alias("difference"), _status(F.abs(diff) > TOLERANCE).alias("status"))


# --- checks of the paired metric table of a run --------------------------------------------

FINDING_COLUMNS = ["check_id", "module", "period", "channel", "segment", "metric", "status", "actual", "expected",
                   "detail"]


def finding(df: DataFrame, check_id: str, **cols) -> DataFrame:
    """Shape any frame into the uniform finding columns (missing ones are null)."""
    out = []
    for c in FINDING_COLUMNS:
        if c == "check_id":
            out.append(F.lit(check_id).alias(c))
        elif c in cols:
            v = cols[c]
            out.append((v if isinstance(v, Column) else F.col(v)).alias(c))
        elif c in df.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).alias(c))
    typed = {"actual": "double", "expected": "double"}
    return df.select(*out).select(*[F.col(c).cast(typed.get(c, "string")).alias(c) for c in FINDING_COLUMNS])


def by_period(paired: DataFrame) -> DataFrame:
    """The paired table back in long form: one value per period (absent periods dropped)."""
    long = paired.select("module", "channel", "segment", "metric", "missing_source",
                         F.col("current_value").alias("current"), F.col("last_year_value").alias("last_year"),
                         "status")
    out = long.unpivot(["module", "channel", "segment", "metric", "missing_source", "status"],
                       ["current", "last_year"], "period", "value")
    present = F.when(F.col("period") == "current", F.col("status") != "missing_current").otherwise(
        F.col("status") != "missing_last_year")
    return out.where(present).drop("status")


# Kinds of metrics: ratios may be null, gaps may be negative, rates and shares lie in [0, 1].
RATIO_METRICS = {
    "conversion", "aov", "arpu", "active_share", "payer_share", "amount_share", "tail_rate", "conversion_rate",
    "upgrade_rate", "bundle_conversion", "bundle_aov", "bundle_arpu", "order_share", "buyer_share", "revenue_share",
    "bundle_rate", "claim_rate", "connect_rate", "claim_buy_rate", "claim_aov", "claim_arpu", "connect_buy_rate",
    "connect_aov", "connect_arpu", "call_buy_rate", "call_aov", "call_arpu", "attainment", "time_progress",
    "progress_gap", "messenger_add_rate", "active_upgrade_rate", "inactive_upgrade_rate", "tail_revenue_share",
}
GAP_METRICS = {"gap", "progress_gap", "non_service_revenue"}
BOUNDED_METRICS = {
    "conversion", "active_share", "payer_share", "amount_share", "tail_rate", "conversion_rate", "upgrade_rate",
    "bundle_conversion", "order_share", "buyer_share", "revenue_share", "bundle_rate", "claim_rate", "connect_rate",
    "claim_buy_rate", "connect_buy_rate", "call_buy_rate", "time_progress", "active_upgrade_rate",
    "inactive_upgrade_rate", "tail_revenue_share",
}
# Metrics counting people: channels may overlap, so total need not equal app + sales.
PEOPLE_METRICS = {
    "active_users", "payers", "buyers", "source_users", "tail_users", "unconverted_users", "converted_users",
    "upgraded_users", "bundle_buyers", "p498_users", "bundle_users", "other_users", "active_buyers",
    "active_source_users", "inactive_source_users", "active_upgraded_users", "inactive_upgraded_users",
    "pool_users", "claimed_users", "called_users", "connected_users", "not_connected_users", "claim_buyers", "connect_buyers", "call_buyers",
}
# Money and order metrics of modules whose channels are exclusive.
ADDITIVE_METRICS = {"revenue", "orders", "source_orders", "source_amount", "tail_orders", "tail_revenue",
                    "converted_revenue", "upgrade_revenue", "converted_orders", "p498_revenue", "other_revenue",
                    "service_revenue", "business_revenue"}

# Formulas recomputed from their operands: (module, ratio, numerator, denominator).
FORMULAS = [
    ("active_efficiency", "conversion", "payers", "active_users"),
    ("active_efficiency", "aov", "paid_amount", "payers"),
    ("active_efficiency", "arpu", "paid_amount", "active_users"),
    ("user_segments", "conversion", "payers", "active_users"),
    ("user_segments", "aov", "paid_amount", "payers"),
    ("user_segments", "arpu", "paid_amount", "active_users"),
    ("user_segments", "bundle_conversion", "bundle_buyers", "active_users"),
    ("user_segments", "bundle_aov", "bundle_revenue", "bundle_buyers"),
    ("user_segments", "bundle_arpu", "bundle_revenue", "active_users"),
    ("product_structure", "conversion", "active_buyers", "active_users"),
    ("product_structure", "aov", "revenue", "buyers"),
    ("product_structure", "arpu", "revenue", "active_users"),
    ("deposit", "tail_rate", "tail_users", "source_users"),
    ("reservoir", "conversion_rate", "converted_users", "source_users"),
    ("reservoir", "upgrade_rate", "upgraded_users", "source_users"),
    ("deposit", "conversion_rate", "converted_users", "source_users"),
    ("deposit", "upgrade_rate", "bundle_users", "source_users"),
    ("high_value", "conversion", "buyers", "pool_users"),
    ("high_value", "aov", "revenue", "buyers"),
    ("high_value", "arpu", "revenue", "pool_users"),
    ("sales_funnel", "claim_rate", "claimed_users", "active_users"),
    ("sales_funnel", "connect_rate", "connected_users", "called_users"),
    ("sales_funnel", "claim_aov", "claim_revenue", "claim_buyers"),
    ("reservoir", "active_upgrade_rate", "active_upgraded_users", "active_source_users"),
    ("reservoir", "inactive_upgrade_rate", "inactive_upgraded_users", "inactive_source_users"),
    ("sales_funnel", "claim_buy_rate", "claim_buyers", "claimed_users"),
    ("sales_funnel", "claim_arpu", "claim_revenue", "claimed_users"),
    ("sales_funnel", "connect_buy_rate", "connect_buyers", "connected_users"),
    ("sales_funnel", "connect_aov", "connect_revenue", "connect_buyers"),
    ("sales_funnel", "connect_arpu", "connect_revenue", "connected_users"),
    ("sales_funnel", "call_buy_rate", "call_buyers", "not_connected_users"),
    ("sales_funnel", "call_aov", "call_revenue", "call_buyers"),
    ("sales_funnel", "call_arpu", "call_revenue", "not_connected_users"),
    ("overview", "attainment", "achieved", "target"),
]
# Shares recomputed from a part and a whole that lies in another row: (module, share, part, module of the whole, whole).
SHARES = [
    ("active_efficiency", "active_share", "active_users", "active_efficiency", "active_users"),
    ("active_efficiency", "payer_share", "payers", "active_efficiency", "payers"),
    ("active_efficiency", "amount_share", "paid_amount", "active_efficiency", "paid_amount"),
    ("user_segments", "active_share", "active_users", "active_efficiency", "active_users"),
    ("user_segments", "payer_share", "payers", "active_efficiency", "payers"),
    ("user_segments", "amount_share", "paid_amount", "active_efficiency", "paid_amount"),
    ("product_structure", "order_share", "orders", "product_structure", "orders"),
    ("product_structure", "buyer_share", "buyers", "product_structure", "buyers"),
    ("product_structure", "revenue_share", "revenue", "product_structure", "revenue"),
    ("high_value", "revenue_share", "revenue", "overview", "revenue"),
    ("deposit", "tail_revenue_share", "tail_revenue", "overview", "revenue"),
]


def formula_operands(paired: DataFrame, spark: SparkSession) -> DataFrame:
    """Per formula and (module, period, channel, segment): reported ratio, numerator and denominator."""
    long = by_period(paired)
    f = spark.createDataFrame(FORMULAS, "module string, metric string, num string, den string")
    ratios = long.join(F.broadcast(f), ["module", "metric"])
    keys = ["module", "period", "channel", "segment"]
    vals = long.select(*keys, F.col("metric").alias("_m"), F.col("value").alias("_v"))
    out = (
        ratios.join(vals.withColumnRenamed("_m", "num").withColumnRenamed("_v", "num_value"), [*keys, "num"], "left")
        .join(vals.withColumnRenamed("_m", "den").withColumnRenamed("_v", "den_value"), [*keys, "den"], "left")
    )
    return out


def check_formulas(paired: DataFrame) -> DataFrame:
    """Recompute each ratio from its operands and fail when it differs by more than the tolerance."""
    ops = formula_operands(paired, paired.sparkSession)
    ok = F.col("num_value").isNotNull() & F.col("den_value").isNotNull() & (F.col("den_value") != 0)
    recomputed = F.when(ok, F.col("num_value") / F.col("den_value"))
    rows = ops.where(ok & F.col("value").isNotNull()).withColumn("expected", recomputed)
    diff = F.abs(F.col("value") - F.col("expected"))
    return finding(rows, "formula", actual="value", status=_status(diff > TOLERANCE),
                   detail=F.concat_ws(" / ", F.col("num"), F.col("den")))


def check_shares(paired: DataFrame) -> DataFrame:
    """Recompute each share from its part and its whole and fail when it differs by more than the tolerance.

    The whole is all channels for the shares of channels and of the deposit tail, all products for those of products,
    and the channel's own total for those of segments.
    """
    long = by_period(paired)
    names = paired.sparkSession.createDataFrame(
        SHARES, "module string, metric string, part string, whole_module string, whole string")
    channel = F.when(F.col("module").isin("active_efficiency", "deposit"), "total").otherwise(F.col("channel"))
    segment = (F.when(F.col("module") == "product_structure", F.regexp_replace("segment", "product=[^;]*", "product=all"))
               .when(F.col("whole_module") == "overview", "dimension=all").otherwise(""))
    shares = long.join(F.broadcast(names), ["module", "metric"]).withColumns(
        {"whole_channel": channel, "whole_segment": segment})
    values = long.select("module", "period", "channel", "segment", "metric", "value")
    parts = values.toDF("module", "period", "channel", "segment", "part", "part_value")
    wholes = values.toDF("whole_module", "period", "whole_channel", "whole_segment", "whole", "whole_value")
    rows = shares.join(parts, ["module", "period", "channel", "segment", "part"]).join(
        wholes, ["whole_module", "period", "whole_channel", "whole_segment", "whole"]).where(
        "whole_value != 0 AND value IS NOT NULL").withColumn("expected", F.col("part_value") / F.col("whole_value"))
    return finding(rows, "share", actual="value", status=_status(F.abs(F.col("value") - F.col("expected")) > TOLERANCE),
                   detail=F.concat_ws(" / ", "part", "whole"))


def check_formula_operands(paired: DataFrame) -> DataFrame:
    """A missing operand warns; a non-finite operand fails; a null result over a non-zero denominator fails."""
    ops = formula_operands(paired, paired.sparkSession)
    missing = F.col("num_value").isNull() | F.col("den_value").isNull()
    bad_operand = (F.col("num_value").isNotNull() & _not_finite(F.col("num_value"))) | (
        F.col("den_value").isNotNull() & _not_finite(F.col("den_value")))
    null_result = F.col("value").isNull() & F.col("den_value").isNotNull() & (F.col("den_value") != 0) & ~missing
    status = F.when(bad_operand | null_result, F.lit("failed")).when(missing, F.lit("warning"))
    reason = (F.when(bad_operand, F.lit("non_numeric_operand")).when(null_result, F.lit("null_result"))
              .when(missing, F.lit("missing_operand")))
    rows = ops.withColumn("_status", status).withColumn("_reason", reason).where(F.col("_status").isNotNull())
    return finding(rows, "formula_operands", actual="value", status="_status", detail="_reason")


def check_zero_denominators(paired: DataFrame) -> DataFrame:
    """Ratios whose denominator is 0: a null ratio warns, any number fails."""
    ops = formula_operands(paired, paired.sparkSession).where(F.col("den_value") == 0)
    status = F.when(F.col("value").isNull(), F.lit("warning")).otherwise(F.lit("failed"))
    return finding(ops, "zero_denominator", actual="value", status=status, detail="den")


def check_values(paired: DataFrame) -> DataFrame:
    """Non-finite values, negatives outside gap metrics, nulls outside ratios, and rates outside [0, 1]."""
    long = by_period(paired)
    v = F.col("value")
    m = F.col("metric")
    reason = (
        F.when(v.isNotNull() & _not_finite(v), F.lit("not_finite"))
        .when(v.isNull() & ~m.isin(*RATIO_METRICS) & ~F.col("missing_source"), F.lit("missing"))
        .when((v < 0) & ~m.isin(*GAP_METRICS), F.lit("negative"))
        .when(m.isin(*BOUNDED_METRICS) & ((v < -TOLERANCE) | (v > 1 + TOLERANCE)), F.lit("out_of_range"))
    )
    rows = long.withColumn("_r", reason).where(F.col("_r").isNotNull())
    return finding(rows, "values", actual="value", status=F.lit("failed"), detail="_r")


def check_unknown_layer(paired: DataFrame) -> DataFrame:
    """Any positive value in the unmapped layer on layer-only rows fails."""
    long = by_period(paired)
    rows = long.where(F.col("segment").startswith("dimension=layer;") & F.col("segment").contains("layer=unmapped")
                      & (F.col("value") > 0))
    return finding(rows, "unknown_layer", actual="value", status=F.lit("failed"))


def check_optional_source(paired: DataFrame) -> DataFrame:
    """One warning per module with metrics marked as missing their source."""
    g = paired.where(F.col("missing_source")).groupBy("module").agg(
        F.array_sort(F.collect_set("metric")).alias("_m"), F.count("*").alias("_n"))
    return finding(g, "optional_source", status=F.lit("warning"), actual="_n",
                   detail=F.array_join("_m", ","))


def _channel_pivot(paired: DataFrame) -> DataFrame:
    long = by_period(paired)
    return long.groupBy("module", "period", "segment", "metric").agg(
        F.max(F.when(F.col("channel") == "total", F.col("value"))).alias("total"),
        F.count_if(F.col("channel") == "total").alias("_has_total"),
        F.sum(F.when(F.col("channel").isin("app", "sales"), F.col("value")).otherwise(0.0)).alias("parts"),
        F.count_if(F.col("channel").isin("app", "sales")).alias("_has_parts"),
    ).where((F.col("_has_total") > 0) & (F.col("_has_parts") > 0))


def check_channel_sums(paired: DataFrame) -> DataFrame:
    """Money and orders of exclusive-channel modules: total = app + sales, else failed."""
    pv = _channel_pivot(paired).where(F.col("metric").isin(*ADDITIVE_METRICS) & (F.col("module") != "high_value"))
    diff = F.col("total") - F.col("parts")
    return finding(pv, "channel_sum", actual="total", expected="parts", status=_status(F.abs(diff) > TOLERANCE))


def check_channel_unverifiable(paired: DataFrame) -> DataFrame:
    """People counts cannot be verified across overlapping channels: one warning per module with counts."""
    pv = _channel_pivot(paired).where(F.col("metric").isin(*PEOPLE_METRICS))
    g = pv.groupBy("module").agg(
        F.count_if(F.abs(F.col("total") - F.col("parts")) > TOLERANCE).alias("_mismatched"),
        F.count("*").alias("_compared"))
    g = g.where(F.col("_mismatched") > 0)
    return finding(g, "channel_unverifiable", status=F.lit("warning"), actual="_mismatched", expected="_compared",
                   detail=F.concat(F.col("_mismatched").cast("string"), F.lit(" of "),
                                   F.col("_compared").cast("string"), F.lit(" people counts differ")))


def check_stage_coverage(paired: DataFrame) -> DataFrame:
    """Known-stage share of users per module, period, channel and cut by stage; warns when some stage is unknown.

    Where layers are cut by stage as well, only parent layers count: their children are the same people.
    """
    key = F.col("segment")
    cut, layer, stage, value = (F.regexp_extract(key, f"(?:^|;){name}=([^;]*)", 1)
                                for name in ("dimension", "layer", "stage", "value"))
    long = by_period(paired).where(cut.contains("stage") & F.col("metric").isin("active_users", "pool_users", "source_users")
                                   & layer.isin("", "-", *LAYERS))
    # Products overlap, so people are counted once per layer and stage by the greatest product row.
    cells = long.groupBy("module", "period", "channel", "metric", F.concat(F.lit("dimension="), cut).alias("segment"),
                         layer.alias("_layer"), F.when(stage == "", value).otherwise(stage).alias("_stage")).agg(
        F.max("value").alias("v"))
    g = cells.groupBy("module", "period", "channel", "metric", "segment").agg(
        F.sum("v").alias("_all"), F.sum(F.when(F.col("_stage") != "unknown", F.col("v")).otherwise(0.0)).alias("_known"))
    share = F.when(F.col("_all") > 0, F.col("_known") / F.col("_all"))
    return finding(g, "stage_coverage", actual=share, status=_status(share < 1, "warning"),
                   detail=F.lit("known-stage share"))


def check_required(paired: DataFrame, statuses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Empty successful modules, catalog metrics missing from a module or a channel, and missing periods."""
    ok = statuses.where(F.col("status") == "success")
    empty = ok.where(F.col("rows") == 0)
    f_empty = finding(empty, "empty_module", status=F.lit("failed"))
    present = paired.select("module", "metric").distinct()
    missing_metric = catalog.join(ok.select("module"), "module", "left_semi").join(present, ["module", "metric"],
                                                                                     "left_anti")
    f_metric = finding(missing_metric, "missing_metric", status=F.lit("failed"))
    need = catalog.where(F.col("per_channel")).join(ok.select("module"), "module", "left_semi")
    grid = need.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in ("app", "sales", "total")])))
    have = paired.select("module", "metric", "channel").distinct()
    missing_channel = grid.join(have, ["module", "metric", "channel"], "left_anti")
    f_channel = finding(missing_channel, "missing_channel", status=F.lit("failed"))
    single = catalog.where(F.col("single_period")).select("module", "metric")
    incomplete = paired.where(F.col("status") != "complete").join(single, ["module", "metric"], "left_anti")
    f_period = finding(incomplete, "missing_period", status=F.lit("failed"), detail="status")
    return reduce(DataFrame.unionByName, [f_empty, f_metric, f_channel, f_period])


REQUIRED_COLUMNS = ["module", "channel", "segment", "metric", "current_value", "last_year_value", "absolute_change",
                    "relative_change", "status", "missing_source"]


def check_columns(paired: DataFrame) -> DataFrame:
    """One failed finding per required column the paired table lacks."""
    spark = paired.sparkSession
    missing = [c for c in REQUIRED_COLUMNS if c not in paired.columns]
    df = spark.createDataFrame([(c,) for c in missing], "metric string")
    return finding(df, "missing_column", status=F.lit("failed"))


def check_module_status(statuses: DataFrame, req: CampaignRequest, catalog_modules: DataFrame) -> DataFrame:
    """Failed or missing required modules fail; absent or inapplicable optional ones and unset windows warn."""
    joined = catalog_modules.join(statuses, "module", "left")
    st = F.col("status")
    status = (
        F.when(st == "failed", F.lit("failed"))
        .when(st.isNull() & F.col("required"), F.lit("failed"))
        .when(st.isNull() | (st == "not_applicable"), F.lit("warning"))
        .otherwise(F.lit("passed"))
    )
    detail = F.coalesce(st, F.lit("absent"))
    out = finding(joined, "module_status", status=status, detail=detail)
    unset = [(k,) for k in ("deposit", "reservoir") if req.source_window(k, "current") is None]
    windows = finding(statuses.sparkSession.createDataFrame(unset, "module string"), "source_window",
                      status=F.lit("warning"), detail=F.lit("source window not set"))
    return out.unionByName(windows)


def metric_catalog(spark: SparkSession) -> DataFrame:
    """The metrics each module must emit, with whether they are per channel and current-period only."""
    from cohortica.plans.review.pack import MODULES, TARGET_METRICS

    rows = []
    for name, metrics in CATALOG_METRICS.items():
        for m in metrics:
            per_channel = not (name == "overview" and m in TARGET_METRICS)
            rows.append((name, m, per_channel, m in MODULES[name].single_period))
    return spark.createDataFrame(rows, "module string, metric string, per_channel boolean, single_period boolean")


# The metrics of a pre-sale cohort broken down by layer x stage.
# Cohort metrics that both the whole cohort and its segments have.
SHARED_COHORT_METRICS = ("source_users", "source_orders", "source_amount", "unconverted_users")
RESERVOIR_COHORT_METRICS = ("source_users", "converted_users", "converted_revenue", "conversion_rate", "upgrade_rate")
SEGMENT_COHORT_METRICS = [
    "source_users", "source_orders", "converted_users", "converted_orders", "source_amount", "converted_revenue",
    "conversion_rate", "unconverted_users", "p498_users", "bundle_users", "other_users", "p498_revenue",
    "bundle_revenue", "other_revenue", "upgrade_rate",
]

# The metrics each module emits, in the order of its columns.
CATALOG_METRICS = {
    "overview": ["revenue", "orders", "buyers", "service_revenue", "business_revenue", "non_service_revenue", "target",
                 "achieved", "attainment", "gap", "time_progress", "progress_gap"],
    "active_efficiency": ["active_users", "payers", "paid_amount", "conversion", "aov", "arpu", "active_share",
                          "payer_share", "amount_share"],
    "user_segments": ["active_users", "payers", "paid_amount", "conversion", "aov", "arpu", "active_share",
                      "payer_share", "amount_share", "bundle_buyers", "bundle_orders", "bundle_revenue",
                      "bundle_conversion", "bundle_aov", "bundle_arpu"],
    "product_structure": ["orders", "buyers", "active_buyers", "active_users", "revenue", "order_share",
                          "buyer_share", "revenue_share", "conversion", "aov", "arpu"],
    "deposit": ["source_users", "source_orders", "source_amount", "tail_users", "tail_orders", "tail_revenue",
                "tail_rate", "tail_revenue_share", "unconverted_users", *[m for m in SEGMENT_COHORT_METRICS if m not in SHARED_COHORT_METRICS]],
    "reservoir": ["source_users", "converted_users", "converted_revenue", "conversion_rate", "upgraded_users",
                  "upgrade_revenue", "upgrade_rate", "active_source_users", "inactive_source_users",
                  "active_upgraded_users", "inactive_upgraded_users", "active_upgrade_rate", "inactive_upgrade_rate",
                  *[m for m in SEGMENT_COHORT_METRICS if m not in RESERVOIR_COHORT_METRICS]],
    "high_value": ["pool_users", "active_users", "buyers", "orders", "revenue", "conversion", "aov", "arpu",
                   "revenue_share", "bundle_buyers", "bundle_orders", "bundle_revenue", "bundle_rate"],
    "sales_funnel": ["active_users", "claimed_users", "called_users", "connected_users", "not_connected_users",
                     "claim_rate", "connect_rate", "claim_buyers", "claim_buy_rate", "claim_revenue", "claim_aov",
                     "claim_arpu", "claim_orders", "connect_buyers", "connect_buy_rate", "connect_revenue",
                     "connect_aov", "connect_arpu", "call_buyers", "call_buy_rate", "call_revenue", "call_aov",
                     "call_arpu", "messenger_added_users", "messenger_add_rate"],
}


# A count that is split: (check, module, whole, parts, status where they differ). Users can buy several classes.
SPLITS = [
    ("conservation", "deposit", "source_users", ("tail_users", "unconverted_users"), "failed"),
    ("conservation", "sales_funnel", "called_users", ("connected_users", "not_connected_users"), "failed"),
    ("destination_overlap", "deposit", "converted_users", ("p498_users", "bundle_users", "other_users"), "warning"),
    ("destination_overlap", "reservoir", "converted_users", ("p498_users", "bundle_users", "other_users"), "warning"),
]


def check_splits(paired: DataFrame) -> DataFrame:
    """Counts that are split into others equal their sum, in every cell that has all of them."""
    long = by_period(paired)
    parts = []
    for check, module, whole, names, bad in SPLITS:
        values = {m: F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in (whole, *names)}
        cells = long.where((F.col("module") == module) & F.col("metric").isin(*values)).groupBy(
            "module", "period", "channel", "segment").agg(*values.values()).dropna(subset=list(values))
        total = reduce(lambda a, b: a + b, [F.col(n) for n in names])
        parts.append(finding(cells, check, metric=F.lit(whole), actual=whole, expected=total,
                             status=_status(F.abs(F.col(whole) - total) > TOLERANCE, bad)))
    return reduce(DataFrame.unionByName, parts)


def check_segment_sums(paired: DataFrame) -> DataFrame:
    """Active users, payers and amounts of all stages, and of all parent layers, add up to the activity module's."""
    long = by_period(paired).where(F.col("metric").isin("active_users", "payers", "paid_amount"))
    parent = F.regexp_extract("segment", ";layer=([^;]*)", 1).isin(*LAYERS)
    cut = F.when(F.col("segment").startswith("dimension=stage;"), "dimension=stage").when(
        F.col("segment").startswith("dimension=layer;") & parent, "dimension=layer")
    keys = ["period", "channel", "metric"]
    sums = long.where(F.col("module") == "user_segments").withColumn("segment", cut).where("segment IS NOT NULL").groupBy(
        *keys, "segment").agg(F.sum("value").alias("parts"))
    whole = long.where(F.col("module") == "active_efficiency").select(*keys, F.col("value").alias("whole"))
    return finding(sums.join(whole, keys).dropna(subset=["parts", "whole"]), "dimension_sum",
                   module=F.lit("user_segments"), actual="parts", expected="whole",
                   status=_status(F.abs(F.col("parts") - F.col("whole")) > TOLERANCE))


def check_sources_fresh(latest: DataFrame, req: CampaignRequest) -> DataFrame:
    """Every source reaches the last day of the campaign that the report covers."""
    due = min(req.current.end, req.as_of)
    return finding(latest, "freshness", metric="source", detail=F.col("latest_day").cast("string"),
                   status=_status(F.coalesce(F.col("latest_day") < F.lit(due), F.lit(True))))


def review_findings(paired: DataFrame, statuses: DataFrame, req: CampaignRequest, latest: DataFrame) -> DataFrame:
    """Every check of a run, as uniform finding rows; ``latest`` has the newest day of each source."""
    from cohortica.plans.review.pack import MODULES

    spark = statuses.sparkSession
    modules = spark.createDataFrame([(n, m.required) for n, m in MODULES.items()], "module string, required boolean")
    parts = [check_module_status(statuses, req, modules), check_columns(paired), check_sources_fresh(latest, req)]
    if set(REQUIRED_COLUMNS) <= set(paired.columns):
        parts += [
            check_required(paired, statuses, metric_catalog(spark)), check_optional_source(paired),
            check_values(paired), check_unknown_layer(paired), check_channel_sums(paired),
            check_channel_unverifiable(paired), check_formulas(paired), check_shares(paired), check_formula_operands(paired),
            check_zero_denominators(paired), check_stage_coverage(paired), check_splits(paired), check_segment_sums(paired),
        ]
    return reduce(DataFrame.unionByName, parts)


def findings_summary(findings: DataFrame) -> DataFrame:
    """Counts of findings by status, and the modules with a failed finding."""
    counts = findings.groupBy().agg(
        F.count_if(F.col("status") == "passed").alias("passed"),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.array_sort(F.collect_set(F.when(F.col("status") == "failed", F.col("module")))).alias("failed_modules"),
    )
    return counts.select(F.col("passed").cast("bigint"), F.col("warnings").cast("bigint"),
                         F.col("failed").cast("bigint"), "failed_modules")


def by_severity(findings: DataFrame) -> DataFrame:
    """Findings with the failed ones first, then warnings, then what passed."""
    rank = F.when(F.col("status") == "failed", 0).when(F.col("status") == "warning", 1).otherwise(2)
    return findings.orderBy(rank, "check_id")


# --- jobs over one data folder ------------------------------------------------------------

def check_numeric_values_job(spark: SparkSession, root: str) -> DataFrame:
    return check_numeric_values(active_efficiency.review_active_efficiency_job(spark, root))


def check_channel_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return check_channel_sum(overview.review_overview_job(spark, root))


def check_rate_range_job(spark: SparkSession, root: str) -> DataFrame:
    return check_rate_range(active_efficiency.review_active_efficiency_job(spark, root))


def check_zero_denominator_job(spark: SparkSession, root: str) -> DataFrame:
    return check_zero_denominator(active_efficiency.review_active_efficiency_job(spark, root))


def check_conservation_job(spark: SparkSession, root: str) -> DataFrame:
    return check_conservation(cohort_conversion.review_deposit_conversion_job(spark, root))


def check_daily_series_job(spark: SparkSession, root: str) -> DataFrame:
    return check_daily_series(kpi.daily_revenue_job(spark, root), dt.date(2026, 8, 31))


def check_destination_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    return check_destination_overlap(deposit_destinations(Tables(spark, root).order_lines, SUMMER_2026))


def check_dimension_sum_job(spark: SparkSession, root: str) -> DataFrame:
    return check_dimension_sum(segments.review_user_segments_job(spark, root),
                               active_efficiency.review_active_efficiency_job(spark, root))


def _saved(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The paired rows and the module statuses of the review run over ``root``."""
    from cohortica.plans.review.pack import saved_rows, saved_run

    snapshot = saved_run(spark, root)
    return saved_rows(spark, snapshot), spark.read.parquet(f"{snapshot}/statuses")


def check_required_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    paired, statuses = _saved(spark, root)
    return check_required(paired, statuses, metric_catalog(spark)).unionByName(check_columns(paired))


def check_optional_source_job(spark: SparkSession, root: str) -> DataFrame:
    return check_optional_source(_saved(spark, root)[0])


def check_unknown_layer_job(spark: SparkSession, root: str) -> DataFrame:
    return check_unknown_layer(_saved(spark, root)[0])


def check_channel_unverifiable_job(spark: SparkSession, root: str) -> DataFrame:
    return check_channel_unverifiable(_saved(spark, root)[0])


def check_formula_operands_job(spark: SparkSession, root: str) -> DataFrame:
    return check_formula_operands(_saved(spark, root)[0])


def check_formulas_job(spark: SparkSession, root: str) -> DataFrame:
    paired = _saved(spark, root)[0]
    return check_formulas(paired).unionByName(check_shares(paired))


def check_stage_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return check_stage_coverage(_saved(spark, root)[0])


def check_module_status_job(spark: SparkSession, root: str) -> DataFrame:
    from cohortica.plans.review.pack import MODULES, REVIEW_REQUEST

    modules = spark.createDataFrame([(n, m.required) for n, m in MODULES.items()], "module string, required boolean")
    return check_module_status(_saved(spark, root)[1], REVIEW_REQUEST, modules)


def validate_review_findings_job(spark: SparkSession, root: str) -> DataFrame:
    from cohortica.plans.review.pack import saved_run

    snapshot = saved_run(spark, root)
    findings = spark.read.parquet(f"{snapshot}/findings")
    summary = spark.read.parquet(f"{snapshot}/findings_summary")
    per_check = findings.groupBy("check_id", "status").agg(F.count("*").cast("bigint").alias("findings"))
    return by_severity(attach_one_row(per_check, summary))


# Reference SQL (DuckDB) for the checks with a fixed form.
def _eff_sql() -> str:
    return active_efficiency.ACTIVE_EFFICIENCY_SQL.strip().rstrip(";")


def check_numeric_values_sql() -> str:
    return f"""
WITH e AS ({_eff_sql()}),
l AS (UNPIVOT (SELECT period, channel, CAST(active_users AS DOUBLE) AS active_users, CAST(payers AS DOUBLE) AS payers,
                      paid_amount, conversion, aov, arpu, active_share, payer_share, amount_share FROM e)
      ON active_users, payers, paid_amount, conversion, aov, arpu, active_share, payer_share, amount_share
      INTO NAME metric VALUE value),
r AS (SELECT *, CASE WHEN isnan(value) OR isinf(value) THEN 'not_finite' WHEN value < 0 THEN 'negative' END AS reason
      FROM l)
SELECT period, channel, metric, reason, 'failed' FROM r WHERE reason IS NOT NULL
"""


def check_rate_range_sql() -> str:
    return f"""
WITH e AS ({_eff_sql()}),
l AS (UNPIVOT (SELECT period, channel, conversion, active_share, payer_share, amount_share FROM e)
      ON conversion, active_share, payer_share, amount_share INTO NAME metric VALUE actual)
SELECT period, channel, metric, actual, 'failed' FROM l WHERE actual < -0.01 OR actual > 1.01
"""


def check_zero_denominator_sql() -> str:
    return f"""
WITH e AS ({_eff_sql()})
SELECT period, channel, 'conversion', CASE WHEN conversion IS NULL THEN 'warning' ELSE 'failed' END FROM e
WHERE active_users = 0
UNION ALL SELECT period, channel, 'arpu', CASE WHEN arpu IS NULL THEN 'warning' ELSE 'failed' END FROM e
WHERE active_users = 0
UNION ALL SELECT period, channel, 'aov', CASE WHEN aov IS NULL THEN 'warning' ELSE 'failed' END FROM e
WHERE payers = 0
"""


def check_channel_sum_sql() -> str:
    ov = overview.OVERVIEW_SQL.strip().rstrip(";")
    return f"""
WITH o AS ({ov}),
l AS (UNPIVOT (SELECT period, channel, revenue, CAST(orders AS DOUBLE) AS orders, CAST(buyers AS DOUBLE) AS buyers
               FROM o) ON revenue, orders, buyers INTO NAME metric VALUE value),
g AS (SELECT period, metric, max(value) FILTER (WHERE channel = 'total') AS actual,
             count(*) FILTER (WHERE channel = 'total') AS ht,
             coalesce(sum(value) FILTER (WHERE channel IN ('app', 'sales')), 0) AS expected
      FROM l GROUP BY 1, 2)
SELECT period, metric, actual, expected, actual - expected,
       CASE WHEN abs(actual - expected) > 0.01 THEN (CASE WHEN metric = 'buyers' THEN 'warning' ELSE 'failed' END)
            ELSE 'passed' END
FROM g WHERE ht > 0
"""


def check_conservation_sql() -> str:
    dep = cohort_conversion.DEPOSIT_CONVERSION_SQL.strip().rstrip(";")
    return f"""
WITH d AS ({dep})
SELECT period, channel, CAST(source_users AS DOUBLE), CAST(tail_users + unconverted_users AS DOUBLE),
       CAST(source_users - tail_users - unconverted_users AS DOUBLE),
       CASE WHEN abs(source_users - tail_users - unconverted_users) > 0.01 THEN 'failed' ELSE 'passed' END
FROM d
"""


def check_daily_series_sql() -> str:
    dr = kpi.DAILY_REVENUE_SQL.strip().rstrip(";")
    return f"""
WITH d AS ({dr}),
f AS (SELECT day, cum_revenue < lag(cum_revenue) OVER (ORDER BY day) AS falls,
             app_revenue < 0 OR sales_revenue < 0 OR revenue < 0 OR cum_revenue < 0 AS neg FROM d),
a AS (SELECT max(day) AS last, count(*) FILTER (WHERE falls) AS nf, count(*) FILTER (WHERE neg) AS nn FROM f)
SELECT 'last_day', CASE WHEN last = DATE '2026-08-31' THEN 'passed' ELSE 'failed' END,
       CASE WHEN last = DATE '2026-08-31' THEN 0 ELSE 1 END FROM a
UNION ALL SELECT 'cumulative_monotone', CASE WHEN nf = 0 THEN 'passed' ELSE 'failed' END, nf FROM a
UNION ALL SELECT 'non_negative', CASE WHEN nn = 0 THEN 'passed' ELSE 'failed' END, nn FROM a
"""
