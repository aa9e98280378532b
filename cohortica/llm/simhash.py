"""Near-duplicate documents by the bits of their SimHash fingerprints.

Two fingerprints that differ in at most ``k`` bits agree in all but ``k`` of any set of blocks. Each distinct
fingerprint is therefore listed once under every choice of agreeing blocks, and only fingerprints under the same key
are compared, bit by bit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.components import components
from cohortica.llm.tables import id_and_text, map_texts, run_folder, slices, written
from cohortica.sources.tables import read_table

SEED = 42
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's shingles; no words give 0.

    Words are split at ASCII white space after A-Z are lower-cased, repeats count, and a text with fewer words than
    a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(shingle_words)), strict=False)
                   ) if len(words) >= shingle_words else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED))
    ones = np.zeros(64, np.int64)
    while len(some := np.fromiter(itertools.islice(hashes, HASHED_AT_ONCE), np.uint64)):
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document."""

    def compute(batches):
        for some in slices(batches):
            found = [fingerprint(text, shingle_words) for text in some.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                             ["doc_id", "fingerprint"])

    texts = id_and_text(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_texts(texts, compute, "doc_id long, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """For each choice of blocks that close fingerprints may share, the mask of those blocks' bits.

    There are six blocks more than bits that may differ: that keeps three quarters of the 64 bits in a key at two
    differing bits, so a key holds few fingerprints by chance.
    """
    edges = np.linspace(0, 64, max_bits + 7).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(blocks, len(blocks) - max_bits)]


def chain(marks: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints within ``max_bits`` of each other, at most one less than there are.

    ``marks`` differ only in the bits outside their common key. Small groups are compared with each other; in large
    ones each mark looks up all marks that close to it, so the work grows with the group and not with its square.
    """
    if len(marks) == 2:  # by far the most frequent case
        if int(marks[0] ^ marks[1]).bit_count() <= max_bits:
            yield int(ids[0]), int(ids[1])
        return
    free = int(np.bitwise_or.reduce(marks ^ marks[0]))
    bits = [1 << b for b in range(64) if free >> b & 1]
    flips = [sum(c) for k in range(1, max_bits + 1) for c in itertools.combinations(bits, k)]
    row_of = {int(m): i for i, m in enumerate(marks)}
    parent = list(range(len(marks)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for mark, i in row_of.items():
        near = ((row_of.get(mark ^ flip) for flip in flips) if len(flips) < len(marks) else
                np.flatnonzero(np.bitwise_count(marks ^ marks[i]) <= max_bits).tolist())
        for j in near:
            if j is not None and j > i and (a := root(i)) != (b := root(j)):
                parent[a] = b
                yield int(ids[i]), int(ids[j])


def links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``classes`` has one row per ``fingerprint`` with an ``id`` that stands for its documents.
    """
    masks = block_masks(max_bits)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(np.uint64(m).view(np.int64).item())))
                     for i, m in enumerate(masks)])
    listed = classes.select(F.explode(keys).alias("key"), "fingerprint", "id")
    together = listed.repartition("key").sortWithinPartitions("key", "fingerprint")

    def compare(batches):
        rest = pa.table({"key": pa.array([], pa.int64()), "fingerprint": pa.array([], pa.int64()),
                         "id": pa.array([], pa.int64())})
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest = pa.concat_tables([rest, pa.Table.from_batches([batch]).cast(rest.schema)])
            key, mark, number = (c.to_numpy() for c in rest.columns)
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
            ends = np.r_[starts[1:], len(key)]
            if batch is not None:  # the last key may go on in the next batch
                rest, starts, ends = rest.slice(starts[-1] if len(starts) else 0), starts[:-1], ends[:-1]
            found = [pair for start, end in zip(starts.tolist(), ends.tolist(), strict=False) if end - start > 1
                     for pair in chain(mark[start:end].view(np.uint64), number[start:end], max_bits)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)],
                                                 ["a", "b"])

    return together.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest
    id that links reach. Null and empty texts have fingerprint zero and link like any other. Repeated rows each give
    a row. A null id never names a component, unless all ids with its fingerprint are null.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    marks = written(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    classes = written(marks.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), f"{folder}/classes")
    found = components(links(classes.where("id IS NOT NULL"), max_bits), folder)
    named = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id names their group, with the same columns; rows without an id stay.

    An id that stands on several texts stays with all of them where it names the group of any, so no group is lost.
    """
    found = near_duplicates(docs, shingle_words, max_bits).where("doc_id IS NOT NULL")
    names_a_group = F.bool_or(F.col("doc_id") == F.col("component_id"))
    dropped = found.groupBy(F.col("doc_id").alias("_dropped")).agg(names_a_group.alias("_names")).where("NOT _names")
    return docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints differ in two bits or fewer."""
    found = near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
