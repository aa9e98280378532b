"""Spark session helpers.

``local_session`` is for laptops and tests. On a cluster, use the session the
platform gives you; the library only reads settings from it.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings the analyses rely on: ANSI arithmetic, AQE for runtime re-planning
# (partition coalescing and skew-join splitting), and wall-clock timestamps.
ANALYTICS_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cohortica") -> SparkSession:
    """A local session with the analytics settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in ANALYTICS_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names a shared folder in that setting; it is used as is. Where it is unset, a local session gets a
    fresh private folder; on a cluster that is an error, since executors cannot see the driver's own disk.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="cohortica-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current
