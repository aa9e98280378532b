"""The campaign review pack: module catalog, the long metric table, period pairing and the review run.

Every module returns a wide table keyed by period, channel and its own cut
columns. ``to_long`` turns it into one metric value per row with a single
``segment`` key, so pairing, checks and routing work the same way for every
module. ``run_campaign_review`` runs each module in isolation, writes its
paired rows to a new snapshot folder, runs the checks over what was written,
and records a run log; a failing module leaves the others intact.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortica.config import CampaignRequest, Window
from cohortica.functions.ratios import div_or_null
from cohortica.plans.review import active_efficiency, cohort_conversion, high_value, overview, sales_funnel, segments
from cohortica.plans.review.common import prepared_activity, prepared_lines
from cohortica.session import ensure_checkpoint_dir
from cohortica.sources.profiling import EVENT_TIME, event_ts
from cohortica.sources.tables import Tables, files_version


@dataclass(frozen=True)
class Module:
    name: str
    build: Callable[..., DataFrame | list[DataFrame]]
    keys: tuple
    sources: tuple
    required: bool = True
    source_window: str | None = None
    missing_source: tuple = ()
    single_period: tuple = ()
    dims: tuple = field(default=())
    # Metrics that exist only on some cuts; a null there means "not defined here" and emits no row.
    sparse: tuple = ()
    # Rows that ``build`` reads several times. A run keeps them while the module works and passes them on.
    prepare: Callable[[Tables, CampaignRequest], DataFrame] | None = None


def _overview(t: Tables, req: CampaignRequest) -> list[DataFrame]:
    """Business and service-team revenue per period and channel, and the current target attainment."""
    ov = overview.overview(t.order_lines, req)
    tgt = overview.target_attainment(ov, req)
    wide_target = tgt.select(F.lit("current").alias("period"), F.lit("total").alias("channel"),
                             F.lit("target").alias("dimension"), "*")
    service = overview.service_revenue(t.order_lines, req).withColumn("dimension", F.lit("service"))
    return [ov.withColumn("dimension", F.lit("all")), service, wide_target]


def _whole_cohort(df: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    return df.withColumns({"dimension": F.lit("all"), "layer": none, "stage": none})


def _presales(t: Tables, req: CampaignRequest) -> DataFrame:
    return cohort_conversion.presale_lines(t.full("order_lines"), req)


def _deposit(t: Tables, req: CampaignRequest, presales: DataFrame | None = None) -> list[DataFrame]:
    """The deposit cohort's conversion as a whole, with its part of all revenue, and by layer and stage."""
    history = _presales(t, req) if presales is None else presales
    total = overview.channel_revenue(t.order_lines, req).where("channel = 'total'").select(
        "period", F.col("revenue").alias("_all"))
    whole = cohort_conversion.deposit_conversion(t.order_lines, req, history).join(total, "period", "left").withColumn(
        "tail_revenue_share", div_or_null("tail_revenue", "_all")).drop("_all")
    return [_whole_cohort(whole),
            cohort_conversion.cohort_segments(t.order_lines, t.activity_day, req, "deposit", history=history)]


def _reservoir(t: Tables, req: CampaignRequest, presales: DataFrame | None = None) -> list[DataFrame]:
    """The lead-in cohort's conversion and upgrades as a whole, and by layer and stage, from its own window."""
    history = _presales(t, req) if presales is None else presales
    parts = cohort_conversion.cohort_segments(t.order_lines, t.activity_day, req, "reservoir", history=history)
    return [_whole_cohort(cohort_conversion.reservoir_conversion(t.order_lines, req, "reservoir", history)),
            _whole_cohort(cohort_conversion.upgrades_by_activity(t.order_lines, t.activity_day, req, history=history)),
            parts.withColumn("upgraded_users", F.col("bundle_users"))]


def _pool(t: Tables, req: CampaignRequest) -> DataFrame:
    """The high-value pool, from whole months of tags and the whole order history."""
    return high_value.high_value_pool(t.full("activity_day"), t.full("order_lines"), req)


def _high_value(t: Tables, req: CampaignRequest, pool: DataFrame | None = None) -> DataFrame:
    return high_value.high_value(t.activity_day, t.order_lines, req, pool=_pool(t, req) if pool is None else pool)


TARGET_METRICS = ("target", "achieved", "attainment", "gap", "time_progress", "progress_gap")

MODULES = {
    m.name: m for m in [
        Module("overview", _overview, ("channel", "dimension"), ("order_lines",), single_period=TARGET_METRICS),
        Module("active_efficiency", lambda t, r: active_efficiency.active_efficiency(t.activity_day, r),
               ("channel",), ("activity_day",)),
        Module("user_segments", lambda t, r: segments.user_segments(t.activity_day, t.order_lines, r),
               ("channel", "dimension", "layer", "stage"), ("activity_day", "order_lines"), dims=("layer", "stage")),
        Module("product_structure", lambda t, r: segments.product_structure(t.activity_day, t.order_lines, r),
               ("channel", "dimension", "layer", "stage", "product"), ("activity_day", "order_lines"),
               dims=("layer", "stage", "product")),
        Module("deposit", _deposit, ("channel", "dimension", "layer", "stage"), ("order_lines", "activity_day"),
               required=False, source_window="deposit", dims=("layer", "stage"), prepare=_presales),
        Module("reservoir", _reservoir, ("channel", "dimension", "layer", "stage"), ("order_lines", "activity_day"),
               required=False, source_window="reservoir", dims=("layer", "stage"), prepare=_presales),
        Module("high_value", _high_value, ("channel", "dimension", "value"), ("activity_day", "order_lines"),
               required=False, dims=("layer", "stage", "product"), sparse=high_value.PRODUCT_ONLY_ON_BUNDLE, prepare=_pool),
        Module("sales_funnel",
               lambda t, r: sales_funnel.sales_funnel(t.activity_day, t.leads, t.calls, t.order_lines, r),
               ("channel", "dimension", "layer", "stage"), ("activity_day", "leads", "calls", "order_lines"),
               required=False, missing_source=sales_funnel.MISSING_SOURCE_METRICS, dims=("layer", "stage")),
    ]
}

LONG_SCHEMA = T.StructType([
    T.StructField("module", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("segment", T.StringType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("missing_source", T.BooleanType()),
])

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def segment_key(cols: list[str]) -> F.Column:
    """'k=v;k=v' of the cut columns (null values as '-'); '' when the module has no cut."""
    if not cols:
        return F.lit("")
    return F.concat_ws(";", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c).cast("string"), F.lit("-"))) for c in cols])


def to_long(df: DataFrame | list[DataFrame], module: Module) -> DataFrame:
    """One row per period, channel, segment and numeric metric of a module's wide table (or its blocks).

    Null values are kept: a ratio over a zero denominator stays a null row.
    """
    if isinstance(df, list):
        parts = [to_long(d, module) for d in df]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    cut = [k for k in module.keys if k != "channel"]
    metrics = [f.name for f in df.schema.fields
               if f.name not in ("period", *module.keys) and isinstance(f.dataType, NUMERIC)]
    keyed = df.select("period", "channel", segment_key(cut).alias("segment"),
                      *[F.col(m).cast("double").alias(m) for m in metrics])
    long = keyed.unpivot(["period", "channel", "segment"], metrics, "metric", "value")
    missing = F.col("metric").isin(*module.missing_source) if module.missing_source else F.lit(False)
    if module.sparse:
        long = long.where(~(F.col("metric").isin(*module.sparse) & F.col("value").isNull()))
    return long.select(F.lit(module.name).alias("module"), "period", "channel", "segment", "metric", "value",
                       missing.alias("missing_source"))


def pair_periods(long: DataFrame) -> DataFrame:
    """Current and last-year value per module, channel, segment and metric, with change and status.

    A key that appears twice within a period raises an error when the result
    is computed; it is never emitted.
    """
    keys = ["module", "channel", "segment", "metric"]
    g = long.groupBy(*keys).agg(
        F.count_if(F.col("period") == "current").alias("_nc"), F.count_if(F.col("period") == "last_year").alias("_nl"),
        F.max(F.when(F.col("period") == "current", F.col("value"))).alias("current_value"),
        F.max(F.when(F.col("period") == "last_year", F.col("value"))).alias("last_year_value"),
        F.max("missing_source").alias("missing_source"),
    )
    dup = (F.col("_nc") > 1) | (F.col("_nl") > 1)
    key_text = F.concat_ws("/", *[F.col(k) for k in keys])
    g = g.withColumn("current_value", F.when(dup, F.raise_error(F.concat(F.lit("repeated key within a period: "),
                                                                          key_text))).otherwise(F.col("current_value")))
    change = F.col("current_value") - F.col("last_year_value")
    status = (F.when((F.col("_nc") > 0) & (F.col("_nl") > 0), F.lit("complete"))
              .when(F.col("_nc") == 0, F.lit("missing_current")).otherwise(F.lit("missing_last_year")))
    return g.select(
        *keys, F.col("current_value").cast("double"), F.col("last_year_value").cast("double"),
        change.alias("absolute_change"),
        F.when(F.col("last_year_value") != 0, change / F.col("last_year_value")).alias("relative_change"),
        status.alias("status"), F.coalesce("missing_source", F.lit(False)).alias("missing_source"),
    )


def pair_overview(overview_df: DataFrame) -> DataFrame:
    """The overview's revenue, orders and buyers paired across periods per channel."""
    module = Module("overview", _overview, ("channel",), ("order_lines",))
    paired = pair_periods(to_long(overview_df, module))
    return paired.select("channel", "metric", "current_value", "last_year_value", "absolute_change",
                         "relative_change", "status")


def pair_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return pair_overview(overview.review_overview_job(spark, root))


# Sections of the business report; a paired row goes to the first section whose rule matches.
SECTIONS = [
    ("headline", lambda: (F.col("module") == "overview") & (F.col("channel") == "total")),
    ("channel_mix", lambda: F.col("module").isin("overview", "active_efficiency")),
    ("stages", lambda: (F.col("module") == "user_segments") & F.col("segment").rlike("^dimension=[^;]*stage")),
    ("audience", lambda: F.col("module") == "user_segments"),
    ("products", lambda: F.col("module") == "product_structure"),
    ("presale_cohorts", lambda: F.col("module").isin("deposit", "reservoir")),
    ("high_value", lambda: F.col("module") == "high_value"),
    ("sales", lambda: F.col("module") == "sales_funnel"),
]


def route_sections(paired: DataFrame) -> DataFrame:
    """Attach the report section of each paired row; rows matching no rule go to 'appendix'."""
    expr = None
    for name, rule in SECTIONS:
        expr = F.when(rule(), F.lit(name)) if expr is None else expr.when(rule(), F.lit(name))
    return paired.withColumn("section", expr.otherwise(F.lit("appendix")))


def module_long(tables: Tables, req: CampaignRequest, name: str) -> DataFrame:
    m = MODULES[name]
    return to_long(m.build(tables, req), m)


def route_sections_job(spark: SparkSession, root: str) -> DataFrame:
    return route_sections(saved_rows(spark, saved_run(spark, root)))


# ---------------------------------------------------------------------------------------------
# The review run

REVIEW_REQUEST = CampaignRequest.create(
    name="summer_2026_review", start="2026-07-01", end="2026-08-31", target=150_000_000, as_of="2026-08-31",
    deposit_source=("2026-05-01", "2026-06-30"), reservoir_source=("2026-04-01", "2026-06-30"),
)

STATUS_SCHEMA = "module string, status string, rows bigint"
# Version of the metric definitions, kept with every saved value.
METRIC_VERSION = "1"
# The columns that the modules read.
ACTIVITY_COLUMNS = ("day", "user_id", "channel_attr", "paid_amount", "grade_name", "pay_status_day",
                    "strategy_tag_month")
LINE_COLUMNS = ("line_id", "order_id", "user_id", "channel_attr", "paid_time", "line_amount", "list_price",
                "is_test_user", "strategy_type", "category_l1", "category_l2", "team_names")


def _window_text(w: Window | None) -> str | None:
    return w.label() if w else None


def latest_source_days(tables: Tables, sources) -> dict:
    """The latest event day of each source table, one small aggregate per table."""
    out = {}
    for s in sorted(set(sources)):
        col = EVENT_TIME.get(s)
        if col:
            out[s] = tables[s].agg(F.max(F.to_date(event_ts(tables[s], col)))).first()[0]
    return out


def activity_slice(activity: DataFrame, req: CampaignRequest, folder: str) -> DataFrame:
    """Write the activity rows the review reads (both periods, from the first day of each start month) once.

    Every module that reads activity then scans this slice instead of the
    whole history, and the run's lineage starts from a written table. Only the
    columns that modules read are kept, with a hash of the whole row: rows that
    differ elsewhere stay apart when exact repeats are removed.
    """
    from cohortica.operators.periods import period_predicate

    windows = [(p, Window(w.start.replace(day=1), w.end)) for p, w in req.period_windows()]
    path = f"{folder}/activity_day"
    whole_row = F.xxhash64(*activity.columns, *[F.isnull(c) for c in activity.columns]).alias("row_hash")
    activity.where(period_predicate("day", windows, kind="day")).select(*ACTIVITY_COLUMNS, whole_row).write.mode(
        "errorifexists").parquet(path)
    return activity.sparkSession.read.parquet(path)


def lines_slice(lines: DataFrame, req: CampaignRequest, folder: str) -> DataFrame:
    """Write the order lines of both periods and of the source windows once, for the modules to scan.

    Reads that need the whole history (the last order before a period) use
    the full table instead (``Tables.full``).
    """
    from cohortica.operators.periods import period_predicate

    windows = list(req.period_windows())
    for kind in ("deposit", "reservoir"):
        for period in req.periods:
            w = req.source_window(kind, period)
            if w is not None:
                windows.append((f"{kind}_{period}", w))
    path = f"{folder}/order_lines"
    lines.where(period_predicate("paid_time", windows)).select(*LINE_COLUMNS).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def run_campaign_review(spark: SparkSession, tables: Tables, req: CampaignRequest, base: str | None = None,
                        modules: list[str] | None = None, parallel_modules: int = 6) -> tuple[DataFrame, str]:
    """Run every module, pair and check, and write one new snapshot folder; return (statuses, snapshot path).

    The request and the required input columns are checked before any module
    runs. Each module is computed and written on its own, so a failure (at
    planning or at execution) marks only that module as failed.
    """
    from cohortica.plans.quality import review_checks
    from cohortica.schemas import check_schema

    names = modules or list(MODULES)
    for name in names:
        for s in MODULES[name].sources:
            check_schema(tables[s], s)
    base = (base or ensure_checkpoint_dir(spark)).rstrip("/")
    started = dt.datetime.now(dt.timezone.utc)
    run_id = started.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    snap = f"{base}/campaign_review/{req.name}/{run_id}"
    source_days = latest_source_days(tables, [s for n in names for s in MODULES[n].sources])
    # The rows of both periods are cached once, dealt out by user, and all modules work on those.
    cached, kept = [], []
    for source, prepare in (("activity_day", prepared_activity), ("order_lines", prepared_lines)):
        if any(source in MODULES[n].sources for n in names):
            cached.append(prepare(tables[source], req).persist())
            tables = tables.with_table(source, cached[-1])

    def run_module(name: str) -> tuple[tuple, tuple]:
        m = MODULES[name]
        windows = {"current": _window_text(req.current), "last_year": _window_text(req.last_year)}
        if m.source_window:
            windows["source_current"] = _window_text(req.source_window(m.source_window, "current"))
            windows["source_last_year"] = _window_text(req.source_window(m.source_window, "last_year"))
        if m.source_window and req.source_window(m.source_window, "current") is None:
            status, rows, error = "not_applicable", 0, None
        else:
            try:
                own = [m.prepare(tables, req).persist()] if m.prepare else []
                kept.extend(own)
                paired = pair_periods(to_long(m.build(tables, req, *own), m)).withColumns({
                    "definition_id": F.concat_ws(".", "module", "metric"), "version": F.lit(METRIC_VERSION),
                    "updated_at": F.lit(started)})
                paired.write.mode("errorifexists").parquet(f"{snap}/modules/{name}")
                rows = spark.read.parquet(f"{snap}/modules/{name}").count()
                status, error = "success", None
            except Exception as exc:
                status, rows, error = "failed", 0, "".join(traceback.format_exception_only(exc)).strip()
        days = [source_days[s] for s in m.sources if source_days.get(s) is not None]
        return (name, status, rows), (name, status, rows, str(windows), max(days).isoformat() if days else None,
                                      error)

    # Modules are independent Spark jobs; submitting a few at once keeps the cluster busy while
    # small stages of one module wait on others. Each module still succeeds or fails on its own.
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_modules, len(names)))) as pool:
            list(pool.map(DataFrame.count, cached))
            results = list(pool.map(run_module, names))
    finally:
        for rows in cached + kept:
            rows.unpersist()
    statuses = [r[0] for r in results]
    log = [r[1] for r in results]
    status_df = spark.createDataFrame(statuses, STATUS_SCHEMA)
    status_df.write.mode("errorifexists").parquet(f"{snap}/statuses")
    spark.createDataFrame(log, "module string, status string, rows bigint, windows string, latest_source_day string, "
                               "error string").write.mode("errorifexists").parquet(f"{snap}/run_log")
    written = [n for n, s, _ in statuses if s == "success"]
    paired_all = (spark.read.parquet(*[f"{snap}/modules/{n}" for n in written]) if written
                  else spark.createDataFrame([], "module string"))
    days = spark.createDataFrame([(t, d) for t, d in source_days.items()], "source string, latest_day date")
    findings = review_checks.review_findings(paired_all, status_df, req, days)
    findings.write.mode("errorifexists").parquet(f"{snap}/findings")
    summary = review_checks.findings_summary(spark.read.parquet(f"{snap}/findings"))
    summary.write.mode("errorifexists").parquet(f"{snap}/findings_summary")
    return spark.read.parquet(f"{snap}/statuses"), snap


def saved_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """The paired rows of all modules of a run."""
    return spark.read.parquet(f"{snapshot}/modules/*")


_RUNS: dict[tuple[str, str, str], str] = {}


def saved_run(spark: SparkSession, root: str) -> str:
    """The snapshot of this application's review run over the files now under ``root``; the first caller starts it.

    Jobs that only read a run's rows (checks, sections, dictionary) share one run instead of each making their own.
    Once a source table has new or other files, the next caller starts a new run.
    """
    sources = sorted({source for module in MODULES.values() for source in module.sources})
    key = (spark.sparkContext.applicationId, root, files_version(spark, root, sources))
    if key not in _RUNS:
        _RUNS[key] = run_campaign_review(spark, Tables(spark, root), REVIEW_REQUEST)[1]
    return _RUNS[key]


def campaign_review_run_job(spark: SparkSession, root: str) -> DataFrame:
    statuses, _ = run_campaign_review(spark, Tables(spark, root), REVIEW_REQUEST)
    return statuses


# Reference SQL (DuckDB): the overview paired across periods.
PAIR_PERIODS_SQL = """
WITH v AS (
  SELECT DISTINCT line_id, order_id, nullif(trim(user_id), '') AS uid, line_amount,
         CASE channel_attr WHEN 'app' THEN 'app' ELSE 'sales' END AS channel,
         CASE WHEN paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01' THEN 'current'
              ELSE 'last_year' END AS period
  FROM order_lines
  WHERE ((paid_time >= TIMESTAMP '2026-07-01' AND paid_time < TIMESTAMP '2026-09-01')
      OR (paid_time >= TIMESTAMP '2025-07-01' AND paid_time < TIMESTAMP '2025-09-01'))
    AND nullif(trim(user_id), '') IS NOT NULL AND is_test_user = 0 AND list_price >= 39
    AND channel_attr IN ('app', 'telesales')),
o AS (
  SELECT period, channel, CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(count(DISTINCT order_id) AS DOUBLE) AS orders, CAST(count(DISTINCT uid) AS DOUBLE) AS buyers
  FROM v GROUP BY 1, 2
  UNION ALL
  SELECT period, 'total', CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE),
         CAST(count(DISTINCT order_id) AS DOUBLE), CAST(count(DISTINCT uid) AS DOUBLE)
  FROM v GROUP BY 1),
l AS (UNPIVOT o ON revenue, orders, buyers INTO NAME metric VALUE value),
p AS (SELECT channel, metric, max(value) FILTER (WHERE period = 'current') AS c,
             max(value) FILTER (WHERE period = 'last_year') AS y,
             count(*) FILTER (WHERE period = 'current') AS nc, count(*) FILTER (WHERE period = 'last_year') AS ny
      FROM l GROUP BY 1, 2)
SELECT channel, metric, c, y, c - y, CASE WHEN y <> 0 THEN (c - y) / y END,
       CASE WHEN nc > 0 AND ny > 0 THEN 'complete' WHEN nc = 0 THEN 'missing_current' ELSE 'missing_last_year' END
FROM p
"""
