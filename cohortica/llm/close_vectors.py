"""Near-duplicate embeddings by Euclidean (p-stable) hashing and exact cosines.

A vector of length one is projected on random directions, and each projection is cut into steps. Vectors that agree
in all steps of a table lie in one bucket of it, which close ones do in at least one of many tables. Only vectors in
one bucket are compared, by their exact cosine.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from cohortica.llm.components import components
from cohortica.llm.tables import run_folder, written
from cohortica.sources.tables import read_table

# Rows of a bucket that are compared with the whole bucket at once.
STRIP = 256

def agreement(cosine: float, width: float) -> float:
    """How likely two vectors of length one fall into the same step of ``width`` on a random projection."""
    steps = width / math.sqrt(2 - 2 * cosine)
    return math.erf(steps / math.sqrt(2)) - math.sqrt(2 / math.pi) / steps * (1 - math.exp(-steps * steps / 2))


@dataclass(frozen=True)
class Hashing:
    """``tables`` tables of ``hashes`` projections each, cut into steps of ``width``."""

    tables: int
    hashes: int
    width: float = 1.5
    seed: int = 7

    @classmethod
    def sized(cls, vectors: int, least: float, missed: float = 0.02, companions: int = 1_000) -> Hashing:
        """For so many ``vectors``: a link at a cosine of ``least`` is missed with a probability of ``missed``.

        Closer vectors are missed far less often. More vectors take more hashes, so that a bucket holds about as many
        unrelated ``companions`` at any size, and more tables: 7 for 50,000 vectors, about 60 for a billion.
        """
        hashes = max(1, round(math.log(max(1, vectors / companions)) / -math.log(agreement(0, cls.width))))
        found = agreement(least, cls.width) ** hashes
        return cls(max(1, math.ceil(math.log(missed) / math.log(1 - found))), hashes)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """One number per vector (rows) and table (columns) that stands for the bucket."""
        random = np.random.default_rng([self.seed, units.shape[1]])
        directions = random.standard_normal((units.shape[1], self.tables * self.hashes))
        steps = np.floor((units @ directions) / self.width + random.random(self.tables * self.hashes)).astype(np.int64)
        factors = random.integers(1, 1 << 62, self.tables * self.hashes) | 1
        with np.errstate(over="ignore"):
            mixed = (steps * factors).reshape(len(units), self.tables, self.hashes).sum(axis=2)
            return (mixed ^ (mixed >> 29)) * 0x1B873593 + np.arange(self.tables)


def units(packed: list[bytes], real: str) -> np.ndarray:
    """Vectors of one dimension, packed as numbers of type ``real``, as doubles at length one."""
    vectors = np.frombuffer(b"".join(packed), real).reshape(len(packed), -1).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def valid_vectors(vectors: DataFrame, real: str) -> DataFrame:
    """``vec_id`` and ``packed`` of every vector that can link: not null or zero, and finite in all components."""

    def pack(batches):
        for batch in batches:
            ids, packed = [], []
            for number, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if vector.is_valid and len(vector.values) and not vector.values.null_count:
                    values = vector.values.to_numpy().astype(real)
                    if np.isfinite(values).all() and values.any():
                        ids.append(number)
                        packed.append((values + values.dtype.type(0)).tobytes())  # minus zero becomes zero
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())],
                                             ["vec_id", "packed"])

    return vectors.where("vec_id IS NOT NULL").mapInArrow(pack, "vec_id long, packed binary")


def in_buckets(classes: DataFrame, hashing: Hashing, real: str, whole: bool = True) -> DataFrame:
    """Each vector once per table, with its ``bucket``; only ``table`` and ``bucket`` if not ``whole``."""
    schema = "id long, size long, packed binary, table int, bucket long" if whole else "table int, bucket long"

    def place(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            sizes = pa.compute.binary_length(rows["packed"])
            for size in pa.compute.unique(sizes):
                some = rows.filter(pa.compute.equal(sizes, size))
                found = hashing.buckets(units(some["packed"].to_pylist(), real))
                for table in range(hashing.tables):
                    placed = some if whole else some.select([])
                    yield from placed.append_column("table", pa.array(np.full(len(some), table, np.int32))).append_column(
                        "bucket", pa.array(found[:, table] ^ size.as_py())).to_batches()

    return classes.mapInArrow(place, schema)


def in_blocks(placed: DataFrame, large: DataFrame, most: int) -> DataFrame:
    """Buckets listed as ``large`` (``n`` vectors) in blocks of about ``most``, each pair of blocks together once.

    ``first`` and ``second`` name the pair.
    """
    rows = placed.join(large, ["table", "bucket"], "left").withColumn(
        "blocks", F.coalesce(F.ceil(F.col("n") / most), F.lit(1)).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = rows.select("table", "bucket", "id", "size", "packed", "block", other)
    return rows.select("table", "bucket", F.least("block", "other").alias("first"),
                       F.greatest("block", "other").alias("second"), "block", "id", "size", "packed")


def compare(rows: pa.Table, hashing: Hashing, least: float, real: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in one bucket with links, the smallest row each is connected with, and how many vectors it links with.

    A link counts in the first table whose bucket both vectors share, so that it counts once. A strip of rows is
    compared at a time, and no pairs are listed: memory grows with the rows, not with their links.
    """
    vectors, table = units(rows["packed"].to_pylist(), real), rows["table"][0].as_py()
    earlier = hashing.buckets(vectors)[:, :table]
    ids, sizes, block = (rows[name].to_numpy() for name in ("id", "size", "block"))
    apart = rows["first"][0].as_py() != rows["second"][0].as_py()
    label, links, linked = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
    for start in range(0, len(ids), STRIP):
        strip = np.arange(start, min(start + STRIP, len(ids)))
        near = vectors[strip] @ vectors.T >= least
        near[strip - start, strip] = False
        if apart:
            near &= block[strip, None] != block
        some = near.any(axis=1)
        near, strip = near[some], strip[some]
        linked[strip] = True
        for row, others in zip(strip, near, strict=True):
            labels = label[others]
            if (labels != label[row]).any():
                labels = np.append(labels, label[row])
                label[np.isin(label, labels)] = labels.min()
        for column in earlier.T:
            near &= column[strip, None] != column
        links[strip] = near @ sizes
    return ids[linked], ids[label[linked]], links[linked]


def link(blocks: DataFrame, hashing: Hashing, least: float, real: str) -> DataFrame:
    """``a``, ``b`` and ``links``: vectors connected within a bucket, and how many links of ``a`` are counted there."""
    keys = ["table", "bucket", "first", "second"]
    together = blocks.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches):
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest = pa.concat_tables([t for t in (rest, pa.Table.from_batches([batch])) if t is not None])
            if rest is None or not len(rest):
                continue
            columns = [rest[k].to_numpy() for k in keys]
            starts = np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)])
            ends = np.r_[starts[1:], len(rest)]
            last = starts[-1]
            if batch is not None:  # the last bucket may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            found = [compare(rest.slice(s, e - s), hashing, least, real)
                     for s, e in zip(starts.tolist(), ends.tolist(), strict=True) if e - s > 1]
            if batch is not None:
                rest = rest.slice(last).combine_chunks()
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["a", "b", "links"])

    return together.mapInArrow(run, "a long, b long, links long")


def close_vectors(vectors: DataFrame, least: float = 0.95, hashing: Hashing | None = None, block: int = 8_000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector of ``vectors`` (``vec_id``, ``embedding``).

    Vectors with a cosine of at least ``least`` are linked if they share a bucket; ``component_id`` is the smallest
    id that links reach, and the vector with that id is kept. Equal vectors are compared as one and all linked with
    each other. A vector without an id, null, zero, or with null or non-finite components links with nothing.
    Repeated rows count as vectors of their own; vectors of different dimensions never link. Buckets of more than
    ``block`` vectors are compared in blocks by several tasks.
    """
    folder = run_folder(vectors.sparkSession, "close_vectors")
    kind = vectors.schema["embedding"].dataType
    single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    real = "f4" if single else "f8"  # moved as they are, compared as doubles
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    # Equal vectors have equal digests, which stand for them where only their class is asked for.
    valid = written(valid_vectors(rows, real).withColumn("digest", F.sha2("packed", 256)), f"{folder}/valid")
    classes = written(valid.groupBy("digest", "packed").agg(F.min("vec_id").alias("id"), F.count("*").alias("size")),
                      f"{folder}/classes")
    hashing = hashing or Hashing.sized(classes.count(), least)
    distinct = classes.select("id", "size", "packed")
    # Written, so that Spark knows its size and can spare the vectors a shuffle.
    large = written(in_buckets(distinct, hashing, real, whole=False).groupBy("table", "bucket").agg(
        F.count("*").alias("n")).where(F.col("n") > block), f"{folder}/large")
    # An id may have several vectors: links are counted per id.
    found = written(link(in_blocks(in_buckets(distinct, hashing, real), large, block), hashing, least, real),
                    f"{folder}/found")
    joined = components(found.select("a", "b"), folder).withColumnRenamed("component", "reached")
    counted = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = classes.join(counted, "id", "left").join(joined, "id", "left").select(
        "digest", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("reached", "id").alias("component_id"))
    linked = valid.select("vec_id", "digest").join(classes, "digest").select("vec_id", "n_links", "component_id")
    others = rows.select("vec_id").exceptAll(valid.select("vec_id")).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(others).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def close_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more."""
    return close_vectors(read_table(spark, root, "embeddings"))
