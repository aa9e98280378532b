"""Live daily app revenue: keep per-day revenue, orders and lines current as order lines arrive.

Order lines land as Parquet files in a folder and are read as a stream. A line counts on its paid day however late
it arrives. Two streaming queries share the source, each with one exact de-duplication and one aggregation:

* lines: distinct ``line_id`` per paid day -> revenue and line count;
* orders: distinct ``order_id`` per paid day -> order count.

The de-duplications keep their keys for good, since any older line may still arrive or be repeated. That state lies
on disk, spread over the shuffle partitions. Each micro-batch's updated day rows are written to an append-only log
folder named by the batch id; rewriting the same batch after a restart overwrites the same folder, and the current
value of a day is its row from the greatest batch. Restarting from the checkpoint therefore neither loses nor
double-counts a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortica.functions.ratios import money_sum

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def app_lines(stream: DataFrame) -> DataFrame:
    """App-attributed lines with a paid time."""
    return stream.where((F.col("channel_attr") == "app") & F.col("paid_time").isNotNull()).select(
        "line_id", "order_id", "line_amount", F.date_trunc("day", "paid_time").alias("paid_day"))


def line_totals(lines: DataFrame) -> DataFrame:
    """Streaming revenue and distinct lines per paid day (exact copies of a line count once)."""
    distinct = lines.dropDuplicates(["line_id", "paid_day"])
    return distinct.groupBy("paid_day").agg(money_sum("line_amount").alias("revenue"),
                                            F.count("*").cast("bigint").alias("lines"))


def order_totals(lines: DataFrame) -> DataFrame:
    """Streaming distinct orders per paid day."""
    distinct = lines.select("order_id", "paid_day").dropDuplicates(["order_id", "paid_day"])
    return distinct.groupBy("paid_day").agg(F.count("*").cast("bigint").alias("orders"))


def _log_writer(log_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, log_path: str, value_cols: list[str]) -> DataFrame:
    """The current value of each day: its row from the greatest batch id in the log."""
    log = spark.read.parquet(log_path)
    latest = log.groupBy("paid_day").agg(F.max_by(F.struct(*value_cols), "batch_id").alias("v"))
    return latest.select("paid_day", *[F.col(f"v.{c}").alias(c) for c in value_cols])


def run_live_daily_revenue(spark: SparkSession, landing: str, schema: StructType, state_dir: str,
                           max_files_per_trigger: int = 1, available_now: bool = True) -> list:
    """Start (or resume) both streaming queries over ``landing``; with ``available_now`` they stop when caught up.

    ``state_dir`` holds the checkpoints and the update logs; resuming with the
    same ``state_dir`` continues from the last committed batch.
    """
    queries = []
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, STATE_ON_DISK)  # a query keeps the setting it starts with
    try:
        for name, build in (("lines", line_totals), ("orders", order_totals)):
            src = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
            writer = (
                build(app_lines(src)).writeStream.outputMode("update")
                .option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
                .foreachBatch(_log_writer(f"{state_dir}/log/{name}"))
            )
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
            queries.append(writer.queryName(f"live_daily_revenue_{name}").start())
    finally:
        spark.conf.set(STATE_STORE, before)
    return queries


def live_daily_revenue(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-day result: revenue, distinct orders and distinct lines of app lines by paid day."""
    lines = latest_rows(spark, f"{state_dir}/log/lines", ["revenue", "lines"])
    orders = latest_rows(spark, f"{state_dir}/log/orders", ["orders"])
    out = lines.join(orders, "paid_day", "full")
    return out.select(
        F.to_date("paid_day").alias("day"), F.col("revenue").cast("double").alias("revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


# Reference SQL (DuckDB): the batch result over the de-duplicated table.
LIVE_DAILY_REVENUE_SQL = """
SELECT CAST(paid_time AS DATE) AS day, CAST(sum(CAST(line_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT line_id) AS lines
FROM (SELECT DISTINCT * FROM order_lines)
WHERE channel_attr = 'app' AND paid_time IS NOT NULL
GROUP BY 1
"""
