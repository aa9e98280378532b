"""All review metrics in one long table, as dashboards and the metric dictionary read them."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.config import SUMMER_2026, CampaignRequest
from cohortica.plans.review import active_efficiency, cohort_conversion, high_value, overview, sales_funnel, segments
from cohortica.plans.review.pack import METRIC_VERSION, activity_slice, latest_source_days, lines_slice
from cohortica.sources.order_lines import run_folder
from cohortica.sources.tables import Tables

SEGMENT = ("dimension", "layer", "stage")


class Result(NamedTuple):
    """A review result: how it is built from its source tables, and its keys besides period and channel."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]
    keys: tuple[str, ...] = ()


RESULTS = {
    "overview": Result(overview.overview, ("order_lines",)),
    "active_efficiency": Result(active_efficiency.active_efficiency, ("activity_day",)),
    "user_segments": Result(segments.user_segments, ("activity_day", "order_lines"), SEGMENT),
    "product_structure": Result(segments.product_structure, ("activity_day", "order_lines"), (*SEGMENT, "product")),
    "deposit": Result(cohort_conversion.deposit_conversion, ("order_lines",)),
    "reservoir": Result(cohort_conversion.reservoir_conversion, ("order_lines",)),
    "high_value": Result(high_value.high_value, ("activity_day", "order_lines"), ("dimension", "value")),
    "sales_funnel": Result(sales_funnel.sales_funnel, ("activity_day", "leads", "calls", "order_lines"), SEGMENT),
}


def metric_rows(result: DataFrame, module: str, keys: tuple[str, ...]) -> DataFrame:
    """``result`` with one row per metric; ``cell`` joins the keys that a row has, or is 'all' without keys."""
    metrics = [c for c in result.columns if c not in ("period", "channel", *keys)]
    cell = F.concat_ws("|", *keys) if keys else F.lit("all")
    wide = result.select("period", "channel", cell.alias("_cell"), *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(["period", "channel", "_cell"], metrics, "metric", "_value")
    return long.select(F.lit(module).alias("module"), "period", "channel", F.col("_cell").alias("cell"), "metric",
                       F.col("_value").alias("value"))


def review_metric_table(tables: Tables, req: CampaignRequest) -> DataFrame:
    """Every metric of every review result, with its definition, version, source status and source day.

    The source day is that of the source table which lags most, so a value is never taken for fresher than it is.
    The activity rows and order lines of the review's windows are written once, and all results read those.
    """
    days = latest_source_days(tables, [s for r in RESULTS.values() for s in r.sources])
    folder = run_folder(tables.spark, "review_metric_table")
    tables = tables.with_table("activity_day", activity_slice(tables.activity_day, req, folder))
    tables = tables.with_table("order_lines", lines_slice(tables.order_lines, req, folder))
    parts = []
    for module, (build, sources, keys) in RESULTS.items():
        known = [days[s] for s in sources if days[s] is not None]
        # The high-value pool depends on orders from before the windows.
        history = {"history": tables.full("order_lines")} if module == "high_value" else {}
        parts.append(metric_rows(build(*[tables[s] for s in sources], req, **history), module, keys).withColumn(
            "source_day", F.lit(min(known) if known else None).cast("date")))
    missing = (F.col("module") == "sales_funnel") & F.col("metric").isin(*sales_funnel.MISSING_SOURCE_METRICS)
    return reduce(DataFrame.unionByName, parts).select(
        "module", "period", "channel", "cell", "metric", "value",
        F.concat_ws(".", "module", "metric").alias("definition_id"), F.lit(METRIC_VERSION).alias("version"),
        F.when(missing, "missing").otherwise("available").alias("source_status"), "source_day")


def review_metric_table_job(spark: SparkSession, root: str) -> DataFrame:
    return review_metric_table(Tables(spark, root), SUMMER_2026)
