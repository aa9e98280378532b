"""What outlives a single review run: the log of all runs, and the metric definitions of each time.

Both are tables that only grow. A run adds its entries and never changes or drops earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from cohortica.config import CampaignRequest
from cohortica.operators.timeline import within_intervals
from cohortica.plans.review.pack import REVIEW_REQUEST, run_campaign_review
from cohortica.session import ensure_checkpoint_dir
from cohortica.sources.order_lines import run_folder
from cohortica.sources.tables import Tables

LOG = "run int, module string, campaign_start date, campaign_end date, status string, rows bigint, snapshot string"


def saved_or_empty(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``, or an empty one before anything was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def record_run(statuses: DataFrame, snapshot: str, req: CampaignRequest, log: str) -> int:
    """Add a review run's module statuses to the log of all runs; return the run's number.

    Runs are numbered in the order in which they are recorded, so they are recorded one after another.
    """
    spark = statuses.sparkSession
    run = (saved_or_empty(spark, log, LOG).agg(F.max("run")).first()[0] or 0) + 1
    statuses.select(
        F.lit(run).alias("run"), "module", F.lit(req.current.start).alias("campaign_start"),
        F.lit(req.current.end).alias("campaign_end"), "status", "rows", F.lit(snapshot).alias("snapshot")
    ).coalesce(1).write.mode("append").parquet(log)
    return run


def run_history(spark: SparkSession, log: str) -> DataFrame:
    """Each module of each run with its status and row count, and how both changed since the module's run before."""
    before = W.partitionBy("module").orderBy("run")  # one row per run
    entries = saved_or_empty(spark, log, LOG)
    return entries.select(
        "run", "module", "campaign_start", "campaign_end", "status", F.lag("status").over(before).alias("previous_status"),
        "rows", (F.col("rows") - F.lag("rows").over(before)).alias("row_change"))


def publish_definitions(dictionary: DataFrame, target: str, at: dt.datetime) -> None:
    """Add the entries of a metric dictionary that are new or read differently than before, valid from ``at`` on."""
    whole = F.struct(*dictionary.columns)
    entries = dictionary.withColumns({"valid_from": F.lit(at).cast("timestamp"), "_now": whole})
    saved = saved_or_empty(dictionary.sparkSession, target, entries.drop("_now").schema)
    latest = saved.groupBy("module", "metric").agg(F.max_by(whole, "valid_from").alias("_saved"))
    entries.join(latest, ["module", "metric"], "left").where(~F.col("_now").eqNullSafe(F.col("_saved"))).select(
        *saved.columns).coalesce(1).write.mode("append").parquet(target)


def with_definitions(rows: DataFrame, target: str) -> DataFrame:
    """``rows`` (``module``, ``metric``, ``updated_at``) with the ``definition``, ``formula`` and so on of their time."""
    saved = rows.sparkSession.read.parquet(target)
    names = [c for c in saved.columns if c not in ("module", "metric")]
    until = F.lead("valid_from").over(W.partitionBy("module", "metric").orderBy("valid_from"))
    dated = saved.withColumns({"valid_until": until, "_metric": F.concat_ws(".", "module", "metric")})
    found = within_intervals(rows.withColumn("_metric", F.concat_ws(".", "module", "metric")),
                             dated.drop("module", "metric"), "_metric", "updated_at", "valid_from", "valid_until", "_then")
    return found.select(*rows.columns, *[f"_then.{c}" for c in (*names, "valid_until")])


# A winter month with the target of the summer campaign and no pre-sales.
JANUARY_REQUEST = CampaignRequest.create(name="january_2026_review", start="2026-01-01", end="2026-01-31",
                                         target=150_000_000, as_of="2026-01-31")


def review_run_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The log of three runs: the summer review, one of January, and the summer review again."""
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "review_run_history")
    for req in (REVIEW_REQUEST, JANUARY_REQUEST, REVIEW_REQUEST):
        statuses, snapshot = run_campaign_review(spark, Tables(spark, root), req, base=folder)
        record_run(statuses, snapshot, req, f"{folder}/log")
    return run_history(spark, f"{folder}/log")
