"""Loading order lines: schema check, id normalisation, de-duplication, quarantine and upserts."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.functions.ids import clean_id
from cohortica.schemas import ORDER_LINES, check_schema
from cohortica.session import ensure_checkpoint_dir
from cohortica.sources.export import read_partitions, replace_partitions
from cohortica.sources.tables import Tables

COLUMNS = ORDER_LINES.fieldNames()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for this run's tables inside the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def split_usable(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean lines (one per line_id) and the quarantined lines with a reason.

    Exact copies are dropped first; a line is unusable without a user after
    trimming, or when it is paid or refunded but has no payment time.
    """
    check_schema(raw, "order_lines")
    df = raw.select(*COLUMNS).dropDuplicates().withColumn("user_id", clean_id("user_id"))
    reason = (
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
        .when(F.col("status").isin("paid", "refunded") & F.col("paid_time").isNull(), F.lit("paid_without_time"))
    )
    tagged = df.withColumn("_reason", reason)
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["line_id"])
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, quarantine


def load_order_lines(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean lines partitioned by paid day and the quarantine; return the clean table as read back."""
    clean, quarantine = split_usable(raw)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    # Rebalance on the partition column: AQE groups each day's lines into few
    # files and splits a heavy day across tasks, instead of every task writing
    # a small file for every day.
    (clean.withColumn("paid_day", F.to_date("paid_time")).hint("rebalance", "paid_day")
     .write.mode("errorifexists").partitionBy("paid_day").parquet(clean_path))
    return raw.sparkSession.read.parquet(clean_path).select(*COLUMNS)


def load_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    folder = run_folder(spark, "order_lines_load")
    return load_order_lines(Tables(spark, root).order_lines, f"{folder}/clean", f"{folder}/quarantine")


UPSERT_COLUMNS = ["line_id", "order_id", "user_id", "status", "line_amount", "paid_time", "loaded_at"]


def latest_versions(df: DataFrame, key: str = "line_id", version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest version (equal versions are identical copies)."""
    cols = [c for c in df.columns if c != key]
    # A hash aggregate with map-side combine, not a sort per key.
    latest = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)


def saved_lines(spark: SparkSession, target_path: str) -> DataFrame | None:
    """The table that :func:`upsert_batches` keeps, or none before its first lines are saved."""
    try:
        return read_partitions(spark, target_path, "id_range")
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def upsert_batches(lines: DataFrame, target_path: str, ids_per_range: int = 1_000_000) -> DataFrame:
    """Merge ``lines`` into the table under ``target_path`` (new or existing), and return the merged table.

    The table is partitioned by ranges of ``line_id``. Ids are given out in order, so the lines of a day lie in few
    ranges; only those are read, merged and replaced, and the files of all others stay as they are. Of each line the
    version with the greatest ``loaded_at`` stays, whatever the order of the calls. A call that was stopped leaves the
    table as it was and is simply repeated; lines that come again change nothing. One call runs at a time.
    """
    spark = lines.sparkSession
    lines = lines.select(*UPSERT_COLUMNS)
    id_range = F.coalesce(F.expr(f"line_id div {ids_per_range}"), F.lit(-1)).alias("id_range")
    ranges = [row.id_range for row in lines.select(id_range).distinct().collect()]
    before = saved_lines(spark, target_path)
    if not ranges:
        return lines if before is None else before.select(*UPSERT_COLUMNS)
    if before is not None:
        lines = before.where(F.col("id_range").isin(ranges)).select(*UPSERT_COLUMNS).union(lines)
    replace_partitions(latest_versions(lines).select("*", id_range), target_path, "id_range")
    return saved_lines(spark, target_path).select(*UPSERT_COLUMNS)


def upsert_order_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return upsert_batches(Tables(spark, root).order_lines, run_folder(spark, "order_lines_upsert"))


def dedupe_calls(calls: DataFrame) -> DataFrame:
    """One row per call action (repeats are identical), with normalised user ids."""
    return calls.dropDuplicates(["action_id"]).withColumn("user_id", clean_id("user_id")).select(
        "action_id", "user_id", "worker_id", "call_created_at", "is_connect", "is_valid_connect", "call_seconds"
    )


def dedupe_calls_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_calls(Tables(spark, root).calls)


# Reference SQL: the clean line table.
LOAD_ORDER_LINES_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_lines),
t AS (SELECT * REPLACE (nullif(trim(user_id), '') AS user_id) FROM d)
SELECT DISTINCT ON (line_id) line_id, order_id, line_no, user_id, status, channel_attr, product_id, product_name,
       category_l1, category_l2, category_l3, subject, strategy_type, paid_time, line_amount, list_price,
       order_amount, received_amount, is_test_user, is_normal_price, team_names, grade_name, pay_status,
       strategy_tag, loaded_at
FROM t WHERE user_id IS NOT NULL AND NOT (status IN ('paid', 'refunded') AND paid_time IS NULL)
"""

# Reference SQL: the newest loaded version of each line.
UPSERT_ORDER_LINES_SQL = """
SELECT DISTINCT ON (line_id) line_id, order_id, user_id, status, line_amount, paid_time, loaded_at
FROM order_lines ORDER BY line_id, loaded_at DESC
"""

# Reference SQL: calls de-duplicated by action.
DEDUPE_CALLS_SQL = """
SELECT DISTINCT action_id, nullif(trim(user_id), '') AS user_id, worker_id, call_created_at, is_connect,
       is_valid_connect, call_seconds
FROM calls
"""
