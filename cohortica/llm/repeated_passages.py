"""Removing passages that occur more than once in a corpus, to the byte.

A passage is any string of a fixed length that starts in two places. Sorting all suffixes of the corpus would find
them, but most text occurs once. So each window of that length is first tied to an anchor, the run of bytes in it
with the lowest hash: equal windows have equal anchors, and windows whose anchor occurs once are unique. The other
windows are listed in blocks that share a core of their bytes. Within the blocks of one core, suffixes are sorted by
induction: the order of those that start one byte later, and the lengths of their common prefixes, give the order and
lengths one byte earlier. Windows whose common prefix reaches the full length are repeated.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.exact_copies import located, texts_of
from cohortica.llm.tables import run_folder, slices, written
from cohortica.sources.tables import read_table

ANCHOR = 32  # bytes of an anchor, a power of two
BLOCK = 32  # windows of a block, as many as bits of its result
SEGMENT = 1 << 20  # bytes of a text that are worked on at once
FILTER_BITS = (27, 30)  # least and most positions of the filters of repeated hashes, as powers of two: 16 to 128 MB
HOT_CORE = 2_000  # different blocks of one core from which windows are counted instead of sorted
MIX = np.uint64(0x9E3779B97F4A7C15)


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all windows of ``text``: position, first and last window start that has it, and hash."""
    windows = len(text) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes, size, factor = text.astype(np.uint64) + np.uint64(1), 1, MIX
    with np.errstate(over="ignore"):
        while size < ANCHOR:
            hashes = hashes[:-size] * factor + hashes[size:]
            size, factor = size * 2, factor * factor
        hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
        hashes ^= hashes >> np.uint64(29)
    # The position in the low bits makes the first of equal runs the anchor.
    low = (hashes & ~np.uint64(2 * SEGMENT - 1)) | np.arange(len(hashes), dtype=np.uint64)
    wanted, reach = length - ANCHOR + 1, 1
    while reach * 2 <= wanted:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < wanted:
        low = np.minimum(low[:len(low) - (wanted - reach)], low[wanted - reach:])
    at = (low & np.uint64(2 * SEGMENT - 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return at[starts], starts, np.r_[starts[1:], windows] - 1, hashes[at[starts]]


def segments(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of ``text`` that have every window once, and where each starts.

    A window near the edge of a part may have another anchor than in the middle of one only if its bytes differ, so
    parts need no more overlap than a window.
    """
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(len(data) - length + 1, 1), SEGMENT):
        yield start, data[start:start + SEGMENT + length - 1]


def different_texts(batch: pa.RecordBatch, copied: np.ndarray) -> Iterator[tuple[int, bytes, int]]:
    """Place, text and copies of each text in a batch of ``row``, ``text``, ``file`` and ``copies``.

    Texts in the filter ``copied`` are passed over unless their copies are known: they come again, each different one
    once.
    """
    for i, (text, copies) in enumerate(zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True)):
        if copies or not in_filter(copied, np.array([xxhash.xxh64_intdigest(text, 42)], np.uint64))[0]:
            yield i, text, copies or 1


def anchor_counts(texts: DataFrame, copied: Broadcast, length: int) -> DataFrame:
    """``hash`` of each anchor and ``n``, its number of places in different texts."""

    def count(batches):
        for some in slices(batches):
            found = [anchors(part, length)[3] for _, text, _ in different_texts(some, copied.value)
                     for _, part in segments(text, length)]
            values, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def filter_positions(hashes: DataFrame) -> int:
    """Positions of a filter of as many hashes: 16 for each, within the limits that are set above."""
    return 1 << min(max(FILTER_BITS), max(min(FILTER_BITS), (16 * hashes.count()).bit_length()))


def hash_filter(hashes: DataFrame, positions: int) -> np.ndarray:
    """A bitmap with the position of every ``hash``."""
    place = F.pmod("hash", F.lit(positions))
    rows = hashes.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bits = np.zeros(positions // 8 + 4096, np.uint8)
    for row in rows.toLocalIterator():
        # A bucket holds 2 ** 15 positions and starts with the position of bit 0.
        bits[row.bucket * 4096:row.bucket * 4096 + 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the filter. Position p lies in bucket 1 + (p - 1) / 2 ** 15, at bit (p - 1) mod 2 ** 15."""
    p = hashes.view(np.int64) % (8 * (len(bits) - 4096))
    bucket, bit = np.where(p > 0, 1 + (p - 1) // 32768, 0), np.where(p > 0, (p - 1) % 32768, 0)
    return (bits[bucket * 4096 + bit // 8] >> (bit % 8).astype(np.uint8)) & 1 > 0


def blocks(text: np.ndarray, length: int, bits: np.ndarray) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Start, valid windows (as bits), core and surroundings of each block of windows with a repeated anchor.

    The windows of a block start at up to ``BLOCK`` places in a row, at fixed distances from the anchor. Its core are
    the bytes that all of them share; the surroundings are those before and after it that only some have.
    """
    at, first, last, hashes = anchors(text, length)
    wanted = in_filter(bits, hashes) if len(at) else np.zeros(0, bool)
    data = text.tobytes()
    for a, low, high in zip(at[wanted].tolist(), first[wanted].tolist(), last[wanted].tolist(), strict=True):
        for q in range((a - high) // BLOCK, (a - low) // BLOCK + 1):
            end = a - q * BLOCK
            start = end - BLOCK + 1
            valid = sum(1 << (p - start) for p in range(max(start, low), min(end, high) + 1))
            left = data[max(start, 0):end].rjust(BLOCK - 1, b"\0")
            right = data[start + length:end + length].ljust(BLOCK - 1, b"\0")
            yield start, valid, xxhash.xxh3_128_digest(data[end:start + length]) + bytes([q]), left + right


def repeated_windows(around: np.ndarray, group: np.ndarray, count: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """For each block the windows (as bits) that occur more than once, by induced sorting.

    ``around`` has the bytes before and after the core, a row per block; blocks of one ``group`` share their core.
    """
    half = BLOCK - 1
    left, right = around[:, :half], around[:, half:]
    order = np.lexsort([*right.T[::-1], group])
    # Common prefix of each suffix with the one sorted before it, counted from the end of the core.
    same = np.cumprod(right[order[1:]] == right[order[:-1]], axis=1).sum(axis=1) if len(order) > 1 else np.zeros(0, int)
    common = np.r_[-1, np.where(group[order[1:]] == group[order[:-1]], same, -1)]
    result = np.zeros(len(group), np.int64)
    for start in range(half, -1, -1):  # windows that start at this byte reach as many bytes beyond the core
        if start < half:
            byte = left[order, start]
            moved = np.lexsort([np.arange(len(order)), byte, group[order]])
            # Two suffixes that are neighbours now share what all between them shared before, and the new byte.
            low = np.full(len(order), -1)
            joined = (group[order[moved[1:]]] == group[order[moved[:-1]]]) & (byte[moved[1:]] == byte[moved[:-1]])
            pairs = np.flatnonzero(joined) + 1
            if len(pairs):
                ends = np.column_stack([moved[pairs - 1] + 1, moved[pairs] + 1]).ravel()
                low[pairs] = np.minimum.reduceat(np.r_[common, 0], ends)[::2]
            order, common = order[moved], low
        run = np.cumsum(common < start) - 1
        here = (valid[order] >> start) & 1
        often = np.bincount(run, here * count[order])[run] > 1
        result[order] |= (here * often) << start
    return result


def sorted_cores(distinct: DataFrame) -> DataFrame:
    """``core``, ``around``, ``valid`` and ``repeated`` of blocks, with the blocks of each core in one task."""
    names = ["core", "around", "valid", "n"]

    def sort(batches):
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest = pa.concat_tables([t for t in (rest, pa.Table.from_batches([batch])) if t is not None])
            if rest is None or not len(rest):
                continue
            cores = np.frombuffer(b"".join(rest["core"].to_pylist()), "S17")
            group = np.cumsum(np.r_[False, cores[1:] != cores[:-1]])
            whole = len(rest) if batch is None else int(np.searchsorted(group, group[-1]))
            if whole:
                done = rest.slice(0, whole)
                around = np.frombuffer(b"".join(done["around"].to_pylist()), np.uint8).reshape(whole, -1)
                found = repeated_windows(around, group[:whole], done["n"].to_numpy(), done["valid"].to_numpy())
                yield from done.drop_columns("n").append_column("repeated", pa.array(found)).filter(
                    pa.array(found != 0)).combine_chunks().to_batches()
            rest = rest.slice(whole).combine_chunks()

    rows = distinct.select(names).repartition("core").sortWithinPartitions("core")
    return rows.mapInArrow(sort, "core binary, around binary, valid long, repeated long")


def counted_windows(distinct: DataFrame) -> DataFrame:
    """The same for blocks of cores that very many share: each window is a key of its own that is counted."""
    start = F.explode(F.sequence(F.lit(0), F.lit(BLOCK - 1))).alias("start")
    rows = distinct.select("core", "around", "valid", "n", start).where(F.expr("shiftright(valid, start) & 1") == 1)
    rows = rows.withColumn("window", F.expr(f"substring(around, start + 1, {BLOCK - 1})"))
    often = rows.groupBy("core", "start", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    return rows.join(often, ["core", "start", "window"]).groupBy("core", "around", "valid").agg(
        F.expr("bit_or(shiftleft(1L, start))").alias("repeated"))


def one_of_each(data: DataFrame, texts: DataFrame, folder: str) -> tuple[np.ndarray, DataFrame]:
    """The filter of texts that may have copies, and those it holds, each different one once with its ``copies``.

    ``texts`` has the ``file``, ``row``, ``digest`` and ``hash`` of every text of ``data``. Only the texts that are
    returned are shuffled; all others pass the filter and are worked on where they lie.
    """
    repeated = written(texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), f"{folder}/hashes")
    positions = filter_positions(repeated)
    position = F.pmod("hash", F.lit(positions)).alias("position")
    firsts = texts.select("*", position).join(repeated.select(position).distinct(), "position", "left_semi").groupBy(
        "digest").agg(F.min(F.struct("file", "row")).alias("first"), F.count("*").alias("copies"))
    return hash_filter(repeated, positions), texts_of(data, firsts.select("first.*", "copies"))


def repeated_spans(data: DataFrame, texts: DataFrame, folder: str, length: int) -> DataFrame:
    """``file``, ``row`` and ``starts`` (windows as start and bits) of each document with repeated windows.

    ``data`` has ``file``, ``row`` and the ``text`` as bytes, and ``texts`` their digests. Texts with copies are left
    out of the result, since all of their windows are repeated; they are listed once and count as often as they occur.
    """
    context = data.sparkSession.sparkContext
    filter_, once = one_of_each(data, texts, folder)
    copied = context.broadcast(filter_)
    columns = ["row", "text", "file", "copies"]
    listed = data.withColumn("copies", F.lit(0).cast("long")).select(columns).union(
        written(once.select(columns), f"{folder}/once"))
    repeated = written(anchor_counts(listed, copied, length).where("n > 1").select("hash"), f"{folder}/anchors")
    bits = context.broadcast(hash_filter(repeated, filter_positions(repeated)))

    def find(batches):
        for some in slices(batches):
            rows = [(i, copies, offset + start, *others) for i, text, copies in different_texts(some, copied.value)
                    for offset, part in segments(text, length) for start, *others in blocks(part, length, bits.value)]
            if rows:
                at, *columns = zip(*rows, strict=True)
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(at)), some.column(2).take(pa.array(at)),
                     *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))],
                    ["row", "file", "copies", "start", "valid", "core", "around"])

    found = written(listed.mapInArrow(
        find, "row long, file string, copies long, start long, valid long, core binary, around binary"), f"{folder}/blocks")
    distinct = written(found.groupBy("core", "around", "valid").agg(F.sum("copies").alias("n")), f"{folder}/distinct")
    hot = written(distinct.groupBy("core").agg(F.count("*").alias("different")).where(
        F.col("different") > HOT_CORE).select("core"), f"{folder}/hot")
    repeated = sorted_cores(distinct.join(hot, "core", "left_anti")).unionByName(
        counted_windows(distinct.join(hot, "core", "left_semi")))
    # A digest of the block is a shorter key than the block.
    block = F.unhex(F.md5(F.concat("core", "around", F.col("valid").cast("string").cast("binary")))).alias("block")
    repeated = written(repeated.select(block, "repeated"), f"{folder}/repeated")
    return found.where("copies = 1").select("file", "row", "start", block).join(repeated, "block").groupBy("file", "row").agg(
        F.collect_list(F.struct("start", "repeated")).alias("starts"))


def covered(starts: np.ndarray, repeated: np.ndarray, length: int) -> np.ndarray:
    """The maximal runs of bytes in any repeated window, as rows of start and end."""
    bits = (repeated[:, None] >> np.arange(BLOCK)) & 1
    places = np.sort((starts[:, None] + np.arange(BLOCK))[bits > 0])
    first = np.flatnonzero(np.r_[True, places[1:] > places[:-1] + length])
    return np.column_stack([places[first], places[np.r_[first[1:], len(places)] - 1] + length])


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed runs of bytes) and ``kept_sha256`` of every document.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else in the texts, in the
    same document or another; strings never cross documents. ``kept_sha256`` is the digest of the bytes that stay.
    A null text is empty. Repeated rows are copies of each other, so all of their passages go.
    """
    folder = run_folder(docs.sparkSession, "repeated_passages")
    documents = located(docs, folder)
    data = documents.withColumn("text", F.col("text").cast("binary"))
    texts = written(data.select("doc_id", "file", "row", F.length("text").cast("long").alias("n_bytes"),
                                F.sha2("text", 256).alias("digest"), F.xxhash64("text").alias("hash")), f"{folder}/texts")
    long_enough = texts.where(F.col("n_bytes") >= length).select("file", "row", "digest", "hash")
    found = written(repeated_spans(data.select("file", "row", "text"), long_enough, folder, length), f"{folder}/spans")

    def remove(batches):
        for some in slices(batches):
            spans, digests = [], []
            for text, starts in zip(some.column(1).to_pylist(), some.column(3), strict=True):
                flat = starts.values.flatten()
                runs = covered(*(c.to_numpy() for c in flat), length)
                edges = [0, *runs.ravel().tolist(), len(text)]
                digests.append(_sha256(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in runs.tolist()])
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(2), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(digests)], ["row", "file", "spans", "kept_sha256"])

    cut = texts_of(data, found).select("row", "text", "file", "starts").mapInArrow(
        remove, "row long, file string, spans array<struct<start: long, end: long>>, kept_sha256 string")
    copied = long_enough.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    whole = F.when(F.col("copies") > 1, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))))
    return texts.join(copied, "digest", "left").join(cut, ["file", "row"], "left").select(
        "doc_id", "n_bytes", F.coalesce(whole, "spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans"),
        F.when(F.col("copies") > 1, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"))


def _sha256(parts: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes that occur elsewhere, and what is left of it."""
    found = without_repeats(read_table(spark, root, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        "kept_sha256")
