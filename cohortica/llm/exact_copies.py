"""Exact deduplication with a stream whose keyed state lives on disk and never expires.

Digests of the texts arrive in a stream. Its state keeps, for every digest seen, how many documents had it, which of
them stays and where that one's content lies (file and row). A digest alone decides nothing: wherever a document hits
a known digest, its whole text is compared with the text that stays. A state that is kept between calls finds copies
of all documents that came before.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.tables import run_folder, whole_text, written
from cohortica.sources.tables import read_table

# Keyed state lies on disk; small stores do not reserve more of it than they fill.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# What decides which of equal texts stays: the greatest of these.
RANK = ("minus_time", "code_points", "minus_id", "file", "row")
# Positions of the filter that finds texts with a known digest: 2 ** 27 bits, 16 MB however many texts there are.
FILTER_BITS = 27


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def sha256(body: Column) -> Column:
    return F.sha2(body.cast("binary"), 256)


def located(docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the file and row that hold them; rows that come from no file are written to one first."""
    columns = [F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")]
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
    try:
        return docs.select(*columns, *place)
    except AnalysisException:
        return written(docs.select(*columns), f"{folder}/documents").select("doc_id", "text", *place)


def state_by_digest(arrivals: DataFrame, source: str, state: str, groups: str) -> DataFrame:
    """``digest``, ``group_size`` and ``keep`` (what is known of the row that stays), from the stream's state.

    The stream takes the files of ``source`` that it hasn't seen yet; its state lies in the folder ``state``.
    """
    spark = arrivals.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        stream = spark.readStream.schema(arrivals.schema).parquet(source).groupBy("digest").agg(
            F.count("*"), F.max(F.struct(*RANK)))
        query = (stream.writeStream.format("noop").outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", state).start())
        query.awaitTermination()
        known = spark.read.format("statestore").load(state)
        return written(known.select("key.digest", F.col("value.count").alias("group_size"),
                                    F.col("value.max").alias("keep")), groups)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def texts_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (with ``file`` and ``row``) with the ``text`` at each place.

    A bitmap of fixed size says of every document whether it may be wanted, so that only those texts are shuffled.
    """
    position = F.pmod(F.xxhash64("file", "row"), F.lit(1 << FILTER_BITS))
    bitmap = wanted.select(position.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bit = F.bitmap_bit_position("p")
    byte = F.conv(F.hex(F.expr("substring(bits, int(bitmap_bit_position(p) div 8) + 1, 1)")), 16, 10).cast("int")
    maybe = documents.withColumn("p", position).join(
        F.broadcast(bitmap), F.bitmap_bucket_number("p") == F.col("bucket")).where(
        F.expr("1").bitwiseAND(F.call_function("shiftright", byte, (bit % 8).cast("int"))) == 1)
    return wanted.join(maybe.select("file", "row", "text"), ["file", "row"])


def kept_before(rows: DataFrame, arrivals: DataFrame, folder: str) -> tuple[DataFrame, DataFrame | None]:
    """The rows of earlier calls that stay instead of copies among ``rows``, and the documents of their files."""
    kept = rows.where("group_size > 1").select("digest", "keep.*").distinct().join(arrivals, ["file", "row"], "left_anti")
    kept = written(kept.select("digest", F.negative("minus_id").alias("doc_id"), *RANK), f"{folder}/kept_before")
    files = [r.file for r in kept.select("file").distinct().collect()]
    if not files:
        return kept, None
    return kept, kept.sparkSession.read.parquet(*files).select(
        F.lit(None).cast("long").alias("doc_id"), whole_text().alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state: str | None = None) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``, ``file`` and ``row`` of every document.

    Texts are equal when they are without ASCII white space; null counts as empty. Of equal texts the one with the
    most code points stays, then the smallest id, then one of the repeated rows; a null id comes after all others.
    Documents that share a digest but not their text are told apart by the text.

    ``state`` is a folder on shared storage that keeps the stream's state between calls, one call at a time. Documents
    are then compared with those of all earlier calls as well, of which the one that stayed still stays; ``group_size``
    counts all of them. The Parquet files of earlier documents must still be there, since texts are read from them
    again; of different texts with one digest, only the first is remembered. A call repeated over the same files keeps
    the same documents, but counts them again.
    """
    spark = docs.sparkSession
    folder = f"{state.rstrip('/')}/calls/{uuid.uuid4().hex}" if state else run_folder(spark, "exact_copies")
    documents = located(docs, folder)
    arrivals = written(documents.select(
        "doc_id", "file", "row", F.char_length("text").alias("code_points"), F.negative("doc_id").alias("minus_id"),
        F.lit(-time.time_ns()).alias("minus_time"), digest(without_white_space(F.col("text"))).alias("digest")),
        f"{folder}/arrivals")
    source = f"{state.rstrip('/')}/calls/*/arrivals" if state else f"{folder}/arrivals"
    groups = state_by_digest(arrivals, source, f"{(state or folder).rstrip('/')}/state", f"{folder}/groups")
    rows = arrivals.join(groups, "digest").withColumn(
        "kept", (F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row")))
    hits = rows.where("group_size > 1").select("digest", "doc_id", *RANK, "kept", F.lit(True).alias("own"))
    if state:
        earlier, their_documents = kept_before(rows, arrivals, folder)
        if their_documents is not None:
            hits = hits.union(earlier.select("*", F.lit(True), F.lit(False)))
            documents = documents.union(their_documents)
    bodies = written(texts_of(documents, hits).withColumn("body", without_white_space(F.col("text"))).drop("text"),
                     f"{folder}/hits")
    stays = bodies.where("kept").select("digest", F.col("body").alias("kept_body"))
    # Written before it is made distinct: a digest with very many rows can then be split over tasks in the join.
    clashes = bodies.where("NOT kept").join(stays, "digest").where("body != kept_body").select("digest")
    clashes = written(clashes, f"{folder}/clashes").distinct()
    result = rows.select("doc_id", F.negative("keep.minus_id").alias("keep_id"), "group_size", "kept", "digest", "file",
                         "row")
    if clashes.isEmpty():
        return result
    apart = bodies.join(clashes, "digest", "left_semi")
    best = apart.groupBy("digest", "body").agg(F.count("*").alias("group_size"), F.max(F.struct(*RANK)).alias("keep"))
    apart = apart.where("own").drop("kept").join(best, ["digest", "body"]).select(
        "doc_id", F.negative("keep.minus_id").alias("keep_id"), "group_size",
        ((F.col("file") == F.col("keep.file")) & (F.col("row") == F.col("keep.row"))).alias("kept"), "digest", "file",
        "row")
    return result.join(clashes, "digest", "left_anti").select(*apart.columns).unionByName(apart)


def without_copies(docs: DataFrame, state: str | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with the same columns; ``docs`` is read from files.

    Null texts count as empty, and of repeated rows one stays; an empty table stays empty. With a ``state`` folder,
    copies of documents from earlier calls go as well (see :func:`exact_copies`).
    """
    stays = exact_copies(docs, state=state).where("kept").select(F.col("file").alias("_file"), F.col("row").alias("_row"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"),
                       F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return rows.join(stays, ["_file", "_row"], "left_semi").select("own.*")


def exact_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return exact_copies(read_table(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
