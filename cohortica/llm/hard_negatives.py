"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Each vector is cut into segments, and the mean and the deviation of every segment are stored with it. The products of
two vectors' means, plus or minus the products of their deviations, bound their score. Pairs that the bounds of a few
long segments can't decide are looked at in more and shorter ones, and only what remains is scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortica.llm.tables import run_folder, written
from cohortica.llm.vectors import matrix, pack

MOST = 1 << 62  # no score counts as larger
CELL = ["size", "target_group", "row_group"]


def segment_counts(size: int) -> list[int]:
    """How many segments a vector has at each level: 1, 4, 16 and so on, of at least three entries each."""
    return [4**level for level in range(16) if 3 * 4**level <= size] or [1]


def summary(vector: np.ndarray) -> np.ndarray:
    """Means, then deviations, of all segments of each level, scaled so that their products bound scores."""
    parts = []
    for count in segment_counts(len(vector)):
        starts = np.arange(count) * len(vector) // count
        lengths = np.diff(starts, append=len(vector))
        means = np.add.reduceat(vector, starts) / lengths
        rest = vector - np.repeat(means, lengths)
        parts += [means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, starts))]
    return np.concatenate(parts)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, whole numbers both, without rounding."""
    result = np.clip(a @ b.T, -MOST, MOST).astype(np.int64)
    wide = math.sqrt(2.0**53 / a.shape[1])  # beyond it a sum of products may not fit a double
    for left, right, out in ((a, b, result), (b, a, result.T)):
        for i in np.flatnonzero(np.abs(left).max(axis=1, initial=0) > wide):
            row = [int(x) for x in left[i]]
            out[i] = [max(-MOST, min(MOST, sum(x * int(y) for x, y in zip(row, other, strict=True)))) for other in right]
    return result


def best(target: np.ndarray, score: np.ndarray, row: np.ndarray, most: int) -> tuple[np.ndarray, ...]:
    """The ``most`` highest scores of each target, ties by the smaller row id, sorted by target and score."""
    order = np.lexsort((row, -score, target))
    target, score, row = target[order], score[order], row[order]
    first = np.searchsorted(target, target)
    kept = np.arange(len(target)) - first < most
    return target[kept], score[kept], row[kept]


class Cell:
    """A block of targets that meets a block of rows, batch by batch, and keeps the best rows of each target."""

    def __init__(self, targets: pa.Table, most: int, same_label: bool):
        self.targets, self.most, self.same_label = targets, most, same_label
        self.ids, self.labels = targets["id"].to_numpy(), targets["label"].to_numpy()
        self.vectors, self.segments = matrix(targets["packed"]), matrix(targets["segments"])
        self.least, self.highest = targets["lowest"].to_numpy().copy(), targets["highest"].to_numpy()
        self.found = tuple(np.empty(0, np.int64) for _ in range(3))

    def offer(self, rows: pa.Table) -> None:
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        vectors, segments = matrix(rows["packed"]), matrix(rows["segments"])
        found = [self.found]
        for start in range(0, len(self.ids), 512):
            t, r = np.arange(start, min(start + 512, len(self.ids))), np.arange(len(ids))
            open_ = (self.labels[t, None] == labels) == self.same_label
            open_ &= self.ids[t, None] != ids
            column = 0
            for count in segment_counts(vectors.shape[1]):
                t, r, open_ = _open_only(t, r, open_)
                means, deviations = (slice(column + k * count, column + (k + 1) * count) for k in (0, 1))
                middle = self.segments[t, means] @ segments[r, means].T
                spread = self.segments[t, deviations] @ segments[r, deviations].T
                spread += 1e-9 * (np.abs(middle) + spread) + 0.5  # scores are whole numbers: room for rounding
                open_ &= (middle + spread >= self.least[t, None]) & (middle - spread <= self.highest[t, None])
                column += 2 * count
            t, r, open_ = _open_only(t, r, open_)
            if not open_.size:
                continue
            scores = exact_scores(self.vectors[t], vectors[r])
            open_ &= (scores >= self.least[t, None]) & (scores <= self.highest[t, None])
            if len(r) > self.most:
                scores[~open_] = -MOST - 1
                place = len(r) - self.most
                open_ &= scores >= np.partition(scores, place, axis=1)[:, place, None]
            a, b = np.nonzero(open_)
            found.append(best(t[a], scores[a, b], ids[r[b]], self.most))
        self.found = best(*(np.concatenate(c) for c in zip(*found, strict=True)), self.most)
        target, score, _ = self.found
        full = np.flatnonzero(np.bincount(target, minlength=len(self.ids)) == self.most)
        self.least[full] = score[np.searchsorted(target, full, "right") - 1]

    def result(self) -> pa.RecordBatch:
        target, score, row = self.found
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids[target]), pa.array(self.targets["positive_id"].to_numpy()[target]), pa.array(row),
             pa.array(score)], ["anchor_id", "positive_id", "id", "score"])


def _open_only(t: np.ndarray, r: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Without the targets and rows that have no open pair left."""
    some_t, some_r = open_.any(axis=1), open_.any(axis=0)
    return t[some_t], r[some_r], open_[np.ix_(some_t, some_r)]


def pieces(batches):
    """The batches cut where a cell or the kind of row changes."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy() for k in [*CELL, "is_row"]]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *changes], [*changes, len(table)], strict=True):
            if end > start:
                yield tuple(c[start] for c in columns[:-1]), columns[-1][start], table.slice(start, end - start)


def search(rows: DataFrame, targets: DataFrame, most: int, same_label: bool, block: int) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``id`` and ``score``: the ``most`` best rows for each of ``targets``.

    Rows count if they have the target's label (or, without ``same_label``, another one) and a score from ``lowest``
    to ``highest``. Targets and rows meet in cells of about ``block`` of each; a task holds the targets of one cell
    and reads its rows in batches.
    """
    row_groups, target_groups = (max(1, -(-table.count() // block)) for table in (rows, targets))

    def placed(table, own, groups, other, others, is_row):
        return table.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"), "is_row": F.lit(is_row)}
                                 ).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    cells = placed(targets, "target_group", target_groups, "row_group", row_groups, 0).unionByName(
        placed(rows, "row_group", row_groups, "target_group", target_groups, 1), allowMissingColumns=True)
    cells = cells.repartition(*CELL).sortWithinPartitions(*CELL, "is_row")

    def run(batches):
        cell = key = None
        targets = []
        for place, is_row, part in pieces(batches):
            if place != key:
                if cell:
                    yield cell.result()
                cell, key, targets = None, place, []
            if not is_row:
                targets.append(part)
            elif targets:
                cell = cell or Cell(pa.concat_tables(targets), most, same_label)
                cell.offer(part)
        if cell:
            yield cell.result()

    found = cells.mapInArrow(run, "anchor_id long, positive_id long, id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, block: int | None = None) -> DataFrame:
    """The hardest negatives of each anchor and positive of ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Rows for which ``anchors`` is true are anchors. Components are scaled and rounded down to whole numbers, so that
    scores (inner products) and their ties are exact. The positives of an anchor are its ``positives`` best other rows
    of the same label; for each, the ``negatives`` best rows of other labels are returned whose score is ``low`` to
    ``high`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``. Higher scores come first, ties by the smaller id.

    Rows without id or label, or whose vector is null, empty or holds null or non-finite entries, take no part. Of
    rows with one id, that with the greatest label (then vector) counts. Vectors of different lengths don't meet.
    Scores beyond 2^62 count as 2^62. ``block`` is the number of rows and of targets that meet in one cell: by
    default it grows with the table up to 65,536, which a task can hold, since larger cells mean fewer copies.
    """
    folder = run_folder(vectors.sparkSession, "hard_negatives")
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = pack(rows, {"packed": lambda v: np.floor(scale * v), "segments": lambda v: summary(np.floor(scale * v))})
    rows = rows.groupBy("id").agg(F.max(F.struct("label", "packed", "segments", "is_anchor")).alias("row"))
    rows = written(rows.select("id", "row.*", F.length("row.packed").alias("size")), f"{folder}/rows")
    block = block or min(65_536, max(4_096, rows.count() // 256))

    any_score = {"lowest": F.lit(-MOST), "highest": F.lit(MOST), "positive_id": F.col("id")}
    chosen = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    pairs = written(search(rows, chosen.withColumns(any_score), positives, True, block).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), f"{folder}/positives")

    share = F.col("positive_score").cast("decimal(20, 0)")
    bands = pairs.select(F.col("anchor_id").alias("id"), "positive_id",
                         F.ceil(share * low / 100).cast("long").alias("lowest"),
                         F.floor(share * high / 100).cast("long").alias("highest")).where("lowest <= highest")
    found = search(rows, written(chosen.join(bands, "id"), f"{folder}/targets"), negatives, False, block)
    return found.withColumnRenamed("id", "negative_id").withColumnRenamed("score", "negative_score").join(
        pairs, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
