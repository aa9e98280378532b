"""Writing results: exports with metadata, aggregate-only dashboard snapshots and read-back verification.

Writers never delete a path they were given. A "replaced" table is a new
``version=<id>`` folder under the target; readers take the greatest version,
so an earlier version stays until its owner removes it.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window as W

from cohortica.operators.joins import attach_one_row
from cohortica.operators.multisets import count_changes

FORMATS = ("parquet", "csv", "json", "orc")


def new_version_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


def export_result(df: DataFrame, target: str, fmt: str = "parquet", metadata: dict | None = None,
                  replace: bool = False) -> str:
    """Write ``df`` with a metadata record; return the folder written.

    Files: ``target`` must not exist yet (no overwrite). Replace: a new
    ``version=<id>`` folder under ``target``; see :func:`read_latest`.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    path = f"{target.rstrip('/')}/version={new_version_id()}" if replace else target
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer = writer.option("header", "true")
    getattr(writer, fmt)(f"{path}/data")
    meta = dict(metadata or {})
    meta.update({"format": fmt, "columns": [f.name for f in df.schema.fields],
                 "schema": df.schema.json(), "written_at": dt.datetime.now(dt.timezone.utc).isoformat()})
    spark = df.sparkSession
    rows = spark.read.format(fmt).options(**({"header": "true", "inferSchema": "true"} if fmt == "csv" else {})).load(
        f"{path}/data").count()
    meta["rows"] = rows
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "metadata string").coalesce(1).write.mode(
        "errorifexists").json(f"{path}/_meta")
    return path


def read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.json(f"{path}/_meta").first()["metadata"])


def read_latest(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of a replaced table."""
    listing = spark.read.json(f"{target.rstrip('/')}/version=*/_meta").select(
        F.col("_metadata.file_path").alias("f"), "metadata")
    latest = listing.select(F.regexp_extract("f", r"version=([^/]+)", 1).alias("v"), "metadata").orderBy(
        F.col("v").desc()).first()
    meta = json.loads(latest["metadata"])
    path = f"{target.rstrip('/')}/version={latest['v']}/data"
    reader = spark.read.format(meta["format"])
    if meta["format"] == "csv":
        reader = reader.option("header", "true").schema(T.StructType.fromJson(json.loads(meta["schema"])))
    return reader.load(path)


def replace_partitions(df: DataFrame, target: str, by: str) -> None:
    """Save ``df`` so that its partitions (values of ``by``) replace those of the table under ``target``.

    The new partitions are written beside the old ones, and only then recorded as current, in one small file. So a
    call that stops halfway changes nothing, readers of the old partitions aren't disturbed, and the files of all other
    partitions stay as they are. See :func:`read_partitions`.
    """
    version = new_version_id()
    path = f"{target}/saved/version={version}"
    df.hint("rebalance", by).write.partitionBy(by).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path).select(by).distinct()
    written.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{target}/current")


def read_partitions(spark: SparkSession, target: str, by: str) -> DataFrame:
    """The table that :func:`replace_partitions` keeps: the newest version of each partition.

    Only folders of current partitions are read, however many versions were saved. Their list holds one entry per
    partition, as Spark's own file listing does.
    """
    current = spark.read.parquet(f"{target}/current")
    key = F.concat_ws("/", "version", F.coalesce(F.col(by).cast("string"), F.lit("")))
    newest = current.groupBy(by).agg(F.max("version").alias("version")).select(key).collect()
    # Partition values keep the type they were saved with.
    fields = [current.schema[by] if f.name == by else f for f in spark.read.parquet(f"{target}/saved").schema]
    saved = spark.read.schema(T.StructType(fields)).parquet(f"{target}/saved")
    return saved.where(key.isin([row[0] for row in newest])).drop("version")


# Columns that identify a person; a dashboard snapshot may never carry them.
PERSONAL_COLUMNS = ("user_id", "uid", "external_user_id", "wecom_open_id", "worker_name", "user_sk", "phone",
                    "salesperson_id")


def kpi_snapshot(df: DataFrame, allow: list[str], target: str, personal=PERSONAL_COLUMNS,
                 fmt: str = "json") -> DataFrame:
    """Write only allow-listed, non-personal columns of an aggregate table to a new snapshot folder.

    The snapshot is JSON lines by default, the form a dashboard loads. An
    allow-list naming a personal column, or naming a column the table does not
    have, is an error; nothing is written then.
    """
    bad = sorted(set(allow) & set(personal))
    if bad:
        raise ValueError(f"personal columns may not be exported: {bad}")
    missing = sorted(set(allow) - set(df.columns))
    if missing:
        raise ValueError(f"allow-listed columns not in the result: {missing}")
    path = f"{target.rstrip('/')}/snapshot={new_version_id()}"
    out = df.select(*allow)
    out.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(out.schema).load(path)


def _numbered(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with ``_copy``, their number among rows of the same key, so that repeats are compared one to one."""
    others = [c for c in df.columns if c not in keys]
    return df.withColumn("_copy", F.row_number().over(W.partitionBy(*keys).orderBy(*(others or keys))))


def _differing_rows(expected: DataFrame, written: DataFrame, keys: list[str], decimals: int) -> DataFrame:
    """One row with ``bad``: how many rows have no partner of their key, or one with other values."""
    common = [c for c in expected.columns if c in written.columns and c not in keys]
    keys = [*keys, "_copy"]
    e, w = (_numbered(df.select(*keys[:-1], *common), keys[:-1]).select(
        *[F.col(k).alias(f"{side}k_{k}") for k in keys], F.struct(F.lit(1), *common).alias(side))
        for df, side in ((expected, "e"), (written, "w")))
    joined = e.join(w, reduce(lambda a, b: a & b, [F.col(f"ek_{k}").eqNullSafe(F.col(f"wk_{k}")) for k in keys]), "full")
    same = F.col("e").isNotNull() & F.col("w").isNotNull()
    for c in common:
        a, b = F.col(f"e.`{c}`"), F.col(f"w.`{c}`")
        equal = a.eqNullSafe(b)
        if isinstance(expected.schema[c].dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            equal |= F.coalesce(F.abs(a.cast("double") - b.cast("double")) <= 10.0**-decimals, F.lit(False))
        same &= equal
    return joined.agg(F.count_if(~same).alias("bad"))


def verify_readback(expected: DataFrame, written: DataFrame, keys: list[str] | None = None,
                    decimals: int = 6) -> DataFrame:
    """Compare a written result with what it should be: columns, row count and every value.

    Fractional numbers may differ by one in the last of ``decimals``, however large they are; everything else must be
    equal. Rows are matched by ``keys``, repeats of a key one to one. Without keys the tables are compared as
    multisets, with fractional numbers rounded, and the failures are the rows that one has more often than the other.

    Returns one finding per check (columns, rows, values) with a status and the number of offending items.
    """
    cols_ok = [f.name for f in expected.schema.fields] == [f.name for f in written.schema.fields]
    col_diff = sorted(set(expected.columns) ^ set(written.columns))
    counts = attach_one_row(expected.agg(F.count("*").alias("n_expected")),
                            written.agg(F.count("*").alias("n_written")))
    if keys:
        values = _differing_rows(expected, written, keys, decimals)
    else:
        common = [c for c in expected.columns if c in written.columns]
        values = count_changes(expected.select(*common), written.select(*common), decimals).agg(
            F.coalesce(F.sum(F.abs("change")), F.lit(0)).alias("bad"))
    checks = F.array(*[F.struct(F.lit(check).alias("check_id"), failures.cast("bigint").alias("failures"),
                                detail.alias("detail")) for check, failures, detail in (
        ("columns", F.lit(0 if cols_ok else max(1, len(col_diff))), F.lit(",".join(col_diff))),
        ("rows", (F.col("n_expected") != F.col("n_written")).cast("int"),
         F.concat_ws(" vs ", F.col("n_expected").cast("string"), F.col("n_written").cast("string"))),
        ("values", F.col("bad"), F.lit(f"to {decimals} decimals")))])
    found = attach_one_row(counts, values).select(F.explode(checks).alias("r")).select("r.*")
    return found.select("check_id", F.when(F.col("failures") == 0, F.lit("passed")).otherwise(F.lit("failed"))
                        .alias("status"), "failures", "detail")
