"""Document quality from the quality of its lines.

A linear-chain conditional random field labels each line good or bad by what the line and its neighbours look like
and by the label of the line before. A document's quality is the share of its text that lies in good lines, each line
counted with the probability that it is good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.labelled import ascend, fold, labelled_texts, sigmoid
from cohortica.llm.tables import id_and_text, map_texts, slices
from cohortica.sources.tables import read_table

NEW_LINE = 10
# Classes of bytes: lower-case letters and parts of non-ASCII characters, upper case, digits, white space,
# sentence punctuation, other symbols.
CLASSES = np.full(256, 5)
CLASSES[[*range(97, 123), *range(128, 256)]] = 0
CLASSES[65:91] = 1
CLASSES[48:58] = 2
CLASSES[[*range(9, 14), 32]] = 3
CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 4
LOOKS = 9


@dataclass
class Lines:
    """The lines of some documents: how each looks, its length in bytes, and the lines of each document."""

    looks: np.ndarray
    sizes: np.ndarray
    per_document: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Lines:
        joined = np.frombuffer(b"\n".join(texts), np.uint8)
        ends = np.r_[np.flatnonzero(joined == NEW_LINE), len(joined)]
        starts = np.r_[0, ends[:-1] + 1]
        line = np.repeat(np.arange(len(ends)), ends - starts + 1)[:len(joined)]
        counts = np.bincount(line * 6 + CLASSES[joined], minlength=len(ends) * 6).reshape(-1, 6).astype(np.float64)
        counts[:-1, 3] -= 1  # the line end itself
        per_document, words, different = [], [], []
        for text in texts:
            own = text.split(b"\n")
            per_document.append(len(own))
            for some in map(bytes.split, own):
                words.append(len(some))
                different.append(len(set(some)))
        sizes = ends - starts
        n, words, different = np.maximum(sizes, 1), np.array(words, float), np.array(different, float)
        last = np.where(sizes > 0, joined[np.maximum(ends - 1, 0)] if len(joined) else 0, 0)
        looks = np.column_stack([
            counts[:, 1] / n, counts[:, 2] / n, counts[:, 4] / n, counts[:, 5] / n,
            1 - different / np.maximum(words, 1), np.log1p(words) / 5, np.minimum(n / np.maximum(words, 1), 40) / 10,
            np.isin(last, [ord(c) for c in ".!?:"]), sizes == 0])
        return cls(looks, sizes, np.array(per_document, np.int64))

    def features(self) -> np.ndarray:
        """Each line's looks beside those of the lines before and after it in its document, and a constant."""
        ends = np.cumsum(self.per_document)
        before, after = np.roll(self.looks, 1, axis=0), np.roll(self.looks, -1, axis=0)
        before[ends - self.per_document] = 0
        after[ends - 1] = 0
        return np.column_stack([self.looks, self.looks**2, before, after, np.ones(len(self.looks))])


class Chains:
    """Lines of many documents in the order in which chains are walked: all first lines, all second lines, ..."""

    def __init__(self, per_document: np.ndarray):
        order = np.argsort(-per_document, kind="stable")
        first = (np.cumsum(per_document) - per_document)[order]
        sizes = per_document[order]
        steps = int(sizes[0]) if len(sizes) else 0
        self.active = np.searchsorted(-sizes, -np.arange(steps), side="left")
        self.rows = [first[:n] + step for step, n in enumerate(self.active.tolist())]

    def marginals(self, scores: np.ndarray, joint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected number of each pair of labels, by forward-backward.

        ``scores`` are the log odds of a good line by its features alone, ``joint[a, b]`` those of label b after a.
        """
        own = np.column_stack([np.exp(np.minimum(-scores, 0)), np.exp(np.minimum(scores, 0))])
        move = np.exp(joint)
        forward, backward = np.empty_like(own), np.ones_like(own)
        for step, rows in enumerate(self.rows):
            p = own[rows] if step == 0 else own[rows] * (forward[self.rows[step - 1][:len(rows)]] @ move)
            forward[rows] = p / p.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for step in range(len(self.rows) - 1, 0, -1):
            rows = self.rows[step]
            previous = self.rows[step - 1][:len(rows)]
            ahead = own[rows] * backward[rows]
            p = ahead @ move.T
            both = forward[previous][:, :, None] * move * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[previous] = p / p.sum(axis=1, keepdims=True)
        p = forward * backward
        return p[:, 1] / p.sum(axis=1), pairs


@dataclass
class LineModel:
    """Weights of the field, and the scale that turns the share of good text into a probability."""

    weights: np.ndarray
    joint: np.ndarray
    scale: tuple[float, float]

    def good_share(self, lines: Lines) -> np.ndarray:
        good, _ = Chains(lines.per_document).marginals(lines.features() @ self.weights, self.joint)
        starts = np.cumsum(lines.per_document) - lines.per_document
        sizes = lines.sizes + 1.0
        return np.add.reduceat(good * sizes, starts) / np.add.reduceat(sizes, starts)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.scale[0] * self.good_share(Lines.of(texts)) + self.scale[1]) if texts else np.zeros(0)


def fit(lines: Lines, labels: np.ndarray, steps: int = 150) -> LineModel:
    """The field that makes the labels likeliest if every line has the label of its document.

    Both labels carry the same total weight. With one label only, every text gets that label's score.
    """
    if len(set(labels.tolist())) < 2:
        return LineModel(np.zeros(4 * LOOKS + 1), np.zeros((2, 2)), (0.0, 3.0 if labels.sum() else 0.0))
    features, chains = lines.features(), Chains(lines.per_document)
    truth = np.repeat(labels, lines.per_document).astype(float)
    after = np.repeat(labels, lines.per_document - 1)
    seen = np.array([[np.sum(after == 0), 0], [0, np.sum(after == 1)]], float)
    n = len(truth)

    def gradient(x):
        good, pairs = chains.marginals(features @ x[:-4], x[-4:].reshape(2, 2))
        return np.r_[features.T @ (truth - good), (seen - pairs).ravel()] / n - 1e-3 * x

    x = ascend(gradient, np.zeros(features.shape[1] + 4), steps, 0.1)
    model = LineModel(x[:-4], x[-4:].reshape(2, 2), (1.0, 0.0))
    share = model.good_share(lines)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    scale = ascend(lambda s: np.array([np.mean(weight * (labels - sigmoid(s[0] * share + s[1])) * share),
                                       np.mean(weight * (labels - sigmoid(s[0] * share + s[1])))]) - 1e-4 * s,
                   np.array([4.0, -2.0]), 500, 0.1)
    return LineModel(model.weights, model.joint, (float(scale[0]), float(scale[1])))


def labelled_lines(texts: DataFrame, most_lines: int) -> tuple[Lines, np.ndarray]:
    """The looks of at most ``most_lines`` lines of ``texts``, whole documents in the order of their ids' hashes.

    They are worked out where the texts are; only these numbers reach the driver.
    """

    def look(batches) -> Iterator[pa.RecordBatch]:
        for some in slices(batches):
            lines = Lines.of(some.column(1).to_pylist())
            ends = np.cumsum(lines.per_document)
            parts = [(lines.looks[e - n:e].astype(np.float32).tobytes(), lines.sizes[e - n:e].astype(np.int64).tobytes())
                     for n, e in zip(lines.per_document.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(2), *(pa.array(c, pa.binary()) for c in zip(*parts, strict=True))],
                ["doc_id", "label", "looks", "sizes"])

    found = map_texts(texts, look, "doc_id long, label int, looks binary, sizes binary")
    rows, left = [], most_lines
    for row in found.where(F.length("sizes") <= 8 * most_lines).orderBy(
            F.xxhash64("doc_id"), "doc_id", "looks").toLocalIterator():
        left -= len(row.sizes) // 8
        if left < 0:
            break
        rows.append(row)
    rows.sort()
    looks = np.frombuffer(b"".join(r.looks for r in rows), np.float32).reshape(-1, LOOKS).astype(float)
    return (Lines(looks, np.frombuffer(b"".join(r.sizes for r in rows), np.int64),
                  np.array([len(r.sizes) // 8 for r in rows], np.int64)), np.array([r.label for r in rows], np.int64))


def as_bytes(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text", F.col("text").cast("binary"))


def quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_labelled: int = 4_000,
            most_lines: int = 1_000_000) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a higher score is likelier of good quality.

    The field is fitted on at most ``most_labelled`` documents of ``labels`` (``doc_id``, ``quality``) for which
    ``usable`` holds, and on at most ``most_lines`` lines of them, so the driver never holds more. A null or empty text is one empty line; repeated rows score alike; without labels every
    document scores one half.
    """
    usable = F.lit(True) if usable is None else usable
    model = fit(*labelled_lines(as_bytes(labelled_texts(docs, labels, "quality", usable, most_labelled)), most_lines))

    def score(batches):
        for some in slices(batches):
            scores = model.scores(some.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return map_texts(as_bytes(id_and_text(docs)), score, "doc_id long, score double")


def quality_job(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality of all documents, learnt from four fifths of the labelled ones."""
    held_out = fold(5) == 0
    found = quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
