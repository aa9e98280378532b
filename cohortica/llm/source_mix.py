"""Mixing sources to target weights: which documents a training mix takes, and how often.

Every source takes whole copies of all its documents plus one more copy of those whose hash lies below a threshold.
The threshold comes from histograms: word counts are summed by source and hash bucket, the bucket in which the
budget runs out is found, and only that bucket is divided further. Nothing is sorted, and a source that holds a third
of all rows is summed where its rows lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortica.llm.tables import WORD, run_folder, whole_text, written
from cohortica.sources.tables import read_table

HASH_BITS = 60
BUCKET_BITS = 12


def place(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Where a document falls among those of its source: 60 bits that depend on its id and text alone."""
    return F.xxhash64(id_column, text_column).bitwiseAND((1 << HASH_BITS) - 1)


def targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """``sizes`` (one row per source) with the ``target`` of each source, in words.

    Sources in code-point order, null last, carry ``weights`` in turn and share ``budget`` times all words. No target
    exceeds ``most`` times its source; what that leaves goes to the others by weight. So a target is the smaller of
    that limit and weight times a common level, and the level is the highest that any split of the sources into
    limited and other ones gives.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    rows = sizes.select("source", "source_size", (F.col("source_size") * most).alias("limit"),
                        F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1).alias("weight"))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    limited = F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * budget - limited) / others)
    return rows.select("source", "source_size", F.least(
        "limit", F.greatest(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")).alias("target"))


def same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on ``source`` in which null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"])).drop("_source")


def thresholds(rows: DataFrame, budgets: DataFrame, folder: str, name: str, overrun: float) -> DataFrame:
    """``source``, ``below`` and ``left`` for each source of ``budgets`` (``source``, ``left``).

    The rows of a source (``source``, ``hash``, ``size``) with a hash under ``below`` fill its budget up to ``left``,
    which is less than the size of the next row. That row is taken too where it would exceed the budget by less than
    ``overrun`` times what is left without it.
    """
    found = budgets.select("source", "left", F.lit(0).cast("long").alias("below"), F.lit(True).alias("open"),
                           F.lit(None).cast("long").alias("past"), F.lit(None).cast("double").alias("over"))
    for step in range(HASH_BITS // BUCKET_BITS):
        width = HASH_BITS - BUCKET_BITS * (step + 1)
        inside = (F.shiftright("hash", width + BUCKET_BITS) == F.shiftright("below", width + BUCKET_BITS)) & F.col("open")
        histogram = same_source(rows, found).where(inside).groupBy(
            "source", F.shiftright("hash", width).alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        order = Window.partitionBy("source").orderBy("bucket")
        summed = same_source(histogram.withColumn("total", F.sum("size").over(order)), found)
        fits = F.col("total") <= F.col("left")
        edge = summed.groupBy("source").agg(
            F.max(F.when(fits, F.col("total"))).alias("taken"), F.max("bucket").alias("last"),
            F.min(F.when(~fits, F.struct("bucket", "n", (F.col("total") - F.col("left")).alias("over")))).alias("edge")).withColumnRenamed("source", "_source")
        next_found = found.join(edge, found["source"].eqNullSafe(edge["_source"]), "left").select(
            "source", (F.col("left") - F.coalesce("taken", F.lit(0))).alias("left"),
            F.when(F.col("last").isNull(), F.col("below")).otherwise(F.shiftleft(
                F.coalesce("edge.bucket", F.col("last") + 1), width)).alias("below"),
            F.coalesce(F.col("edge.n") > 1, F.lit(False)).alias("open"),
            F.when(F.col("last").isNull(), F.col("past")).otherwise(
                F.shiftleft(F.col("edge.bucket") + 1, width)).alias("past"),
            F.when(F.col("last").isNull(), F.col("over")).otherwise(F.col("edge.over")).alias("over"))
        found = written(next_found, f"{folder}/{name}-{step}")
        if found.where("open").isEmpty():
            break
    nearer = F.coalesce(F.col("over") < F.col("left") * overrun, F.lit(False))
    return found.select("source", F.when(nearer, F.col("past")).otherwise(F.col("below")).alias("below"),
                        F.when(nearer, 0.0).otherwise(F.col("left")).alias("left"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5, most: float = 2.0,
                ) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each document, and the rule per source that says so.

    The first table has ``doc_id``, ``source``, ``hash``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``; the second one row per source, for :func:`copies`. After the threshold, documents small enough for
    the rest of the budget have a second threshold among themselves, so that one long document at the edge does not
    keep a source far from its target. A null text has no words; a null source is a source of its own; repeated rows
    share a hash and are taken alike; an empty table gives empty tables.
    """
    folder = run_folder(docs.sparkSession, "source_mix")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        whole_text().alias("text"))
    rows = written(texts.select("doc_id", "source", place().alias("hash"),
                                F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")), f"{folder}/sizes")
    plan = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(plan.withColumn("whole", whole).withColumn(
        "left", F.col("target") - F.col("whole") * F.col("source_size")), f"{folder}/targets")
    first = thresholds(rows, plan.select("source", "left"), folder, "first", 0.1)
    beyond = same_source(rows, first).where("hash >= below AND size <= left").select("source", "hash", "size")
    second = thresholds(beyond, first.select("source", "left"), folder, "second", 1.0)
    rule = same_source(plan.drop("left"), first.withColumnRenamed("left", "small"))
    rule = written(same_source(rule, second.select("source", F.col("below").alias("small_below"))), f"{folder}/rule")
    taken = same_source(rows, rule).withColumn("copies", copies())
    return taken.select("doc_id", "source", "hash", "size", "source_size", "target", "copies"), rule


def copies() -> Column:
    """How often the mix takes a document with ``hash`` and ``size``, by the rule of its source beside it.

    A source whose whole target is met by taking all of it has no extra copies, not even of empty documents.
    """
    rest = F.col("target") > F.col("whole") * F.col("source_size")
    extra = (F.col("hash") < F.col("below")) | (F.col("size") <= F.col("small")) & (F.col("hash") < F.col("small_below"))
    return (F.col("whole") + (rest & extra).cast("int")).cast("int")


def mix(docs: DataFrame, **parameters) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with the same columns."""
    _, rule = mixing_plan(docs, **parameters)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    rows = docs.select(own).select(
        "own", F.col("own.source").cast("string").alias("source"),
        F.xxhash64(F.col("own.doc_id").cast("long"), F.coalesce(F.col("own.text").cast("string"), F.lit("")))
        .bitwiseAND((1 << HASH_BITS) - 1).alias("hash"),
        F.regexp_count(F.coalesce("own.text", F.lit("")), F.lit(WORD)).alias("size"))
    rows = same_source(rows, rule).withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies())))
    return rows.select("own.*")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document, with source weights 3, 1, 2 in turn."""
    taken, _ = mixing_plan(read_table(spark, root, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
