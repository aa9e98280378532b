"""Toxicity of documents whose insults may be disguised.

Disguise (leetspeak, letters set apart, letters repeated) is a noisy channel: each written character stands for one
of a few letters, for none or for the end of a word. The Viterbi algorithm finds the likeliest words under a character
model counted over the whole corpus. Words, as written and as restored, are then scored by how surely they mark toxic
documents.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortica.llm.labelled import ascend, fold, labelled_texts, sigmoid
from cohortica.llm.tables import id_and_text, map_texts, run_folder, slices, whole_text, written
from cohortica.sources.tables import read_table

# The letters that a character of a disguised word may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "*": "aeiou", "#": "h", "€": "e",
}
ORDER = 4
LETTERS = "abcdefghijklmnopqrstuvwxyz"
CODES = {c: i for i, c in enumerate(" " + LETTERS)} | {"?": 27}  # 27: any letter beyond a-z
SYMBOLS = 28
LEAVE_OUT = math.log(0.0001)
SUBSTITUTE = math.log(0.3)
REPEAT = math.log(0.1)
PREFIXES = (4, 5, 6)
TOXIC_FROM = 0.3  # misses fewer toxic documents than 0.5 and drops no more clean ones
CACHED_WORDS = 200_000
CACHED_LENGTH = 64
WORDS = re.compile(r"[^\W\d_]+")
EDGES = ".,;:?\"'()-_"
MARKS = EDGES + "!*#$+|<"
# A character that may stand for a letter, a letter written twice, or letters with other characters between them.
DISGUISED = re.compile(r"[0-9@$!|+(<*#€]|([^\W\d_])\1|[^\W\d_][\W_]+[^\W\d_]")
# Single characters between white space or the ends of the text, each with or without punctuation.
SINGLE = rf"(?=\S)[{re.escape(EDGES)}]*+[^\s{re.escape(EDGES)}]?+[!{re.escape(EDGES)}]*+"
SET_APART = re.compile(rf"(?<!\S){SINGLE}(?:\s++{SINGLE}(?!\S))+")


def character_counts(docs: DataFrame) -> DataFrame:
    """``gram`` and ``n``: how often each run of four characters occurs in all texts, as codes of this module."""
    table = np.zeros(256, np.int64)
    table[128:] = CODES["?"]
    for c in LETTERS:
        table[ord(c)] = table[ord(c.upper())] = CODES[c]

    def count(batches):
        totals = np.zeros(SYMBOLS**ORDER, np.int64)
        for some in slices(batches):
            joined = "    ".join(["", *some.column(1).to_pylist(), ""]).encode()
            codes = table[np.frombuffer(joined, np.uint8)]
            gram = codes[:-3] * SYMBOLS**3 + codes[1:-2] * SYMBOLS**2 + codes[2:-1] * SYMBOLS + codes[3:]
            totals += np.bincount(gram, minlength=len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["gram", "n"])

    return map_texts(id_and_text(docs), count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def character_model(counts: DataFrame) -> list[float]:
    """Log probability of each run of four characters' last one, mixed from all orders; of fixed size for any corpus."""
    n = np.zeros(SYMBOLS**ORDER)
    for row in counts.toLocalIterator():
        n[row.gram] = row.n
    n = n.reshape((SYMBOLS,) * ORDER)
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        seen = n.sum(axis=tuple(range(ORDER - order)))
        p = (seen + 2 * p) / (seen.sum(axis=-1, keepdims=True) + 2)
    return np.log(p).ravel().tolist()


@functools.lru_cache(4096)
def readings(c: str) -> tuple[dict[str, tuple[int, float]], float | None]:
    """The letters ``c`` may stand for, with their codes and log probabilities, and that of its being no letter."""
    if WORDS.match(c):
        return {c: (CODES.get(c, CODES["?"]), 0.0)}, None
    letters = {letter: (CODES[letter], SUBSTITUTE) for letter in STANDS_FOR.get(c, "")}
    return letters, LEAVE_OUT if letters and c != "*" else 0.0


def restore(text: str, model: list[float]) -> str:
    """The likeliest words behind ``text`` (lower case), in letters a-z and others as they are, with spaces between.

    The best path to every state is kept, so no reading is lost.

    Whatever is no letter, white space too, either joins the letters beside it or ends a word.
    """
    paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}  # by the codes of the last three characters
    for c, run in itertools.groupby(text):
        letters, gap = readings(c)
        length = min(len(list(run)), 3) if letters else 1
        again = REPEAT if length < 3 else 0.0
        for _ in range(length):
            following: dict[int, tuple[float, tuple | None]] = {}
            for state, (score, trail) in paths.items():
                grams = state * SYMBOLS
                steps = [(grams + code, score + cost + model[grams + code], (letter, trail))
                         for letter, (code, cost) in letters.items()]
                if gap is not None:
                    steps += (state, score + gap, trail), (grams, score + gap + model[grams], (" ", trail))
                if trail and trail[0] in letters:
                    steps.append((state, score + again + letters[trail[0]][1], trail))
                for now, total, path in steps:
                    now %= SYMBOLS**3
                    if now not in following or total > following[now][0]:
                        following[now] = (total, path)
            paths = following
    trail = max((score + model[state * SYMBOLS], state, trail) for state, (score, trail) in paths.items())[2]
    found = []
    while trail:
        letter, trail = trail
        found.append(letter)
    return "".join(reversed(found)).strip()


def words_of(token: str, model: list[float]) -> set[str]:
    """The words in one token (text between white space, in lower case), as written and as restored.

    Marks at the edges are read both as letters and as punctuation.
    """
    words = set(WORDS.findall(token))
    for part in {token.strip(EDGES), token.strip(MARKS)}:
        if DISGUISED.search(part):
            words.update(restore(part, model).split())
    return words


def apart(text: str, model: list[float]) -> set[str]:
    """Words whose letters are set apart by white space."""
    return {word for found in SET_APART.finditer(text) for word in restore(found.group(), model).split()}


def may_hold(beginnings: Iterable[str]) -> re.Pattern:
    """Finds something in every text that has a word with one of these ``beginnings``, as written or as restored.

    It is much faster than restoring, which only the texts where it finds something need.
    """

    def any_of(starts: set[str]) -> str:
        if "" in starts:
            return ""
        return "(?:" + "|".join(
            f"[{re.escape(c + ''.join(k for k, v in STANDS_FOR.items() if c in v))}][{re.escape(c)}\\W\\d_]*"
            + any_of({start[1:] for start in starts if start[0] == c}) for c in sorted({s[0] for s in starts})) + ")"

    return re.compile(r"(?<![^\W\d_])" + any_of({word[:max(PREFIXES)] for word in beginnings}))


def signs(word: str) -> list[str]:
    """What is counted of a word: itself and its beginnings, which inflected forms share."""
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) >= n)]


def sign_weights(texts: DataFrame, model, folder: str, strength: float = 6.0) -> dict[str, float]:
    """How surely each sign marks a toxic document, for the signs that do so in over two fifths of cases.

    ``texts`` are the labelled documents. Copies of one text count once, told by the lowest hash of their runs of
    three words; where their labels differ, as toxic. The share of toxic documents is drawn towards the overall share with the weight of ``strength``
    documents, so that a few chance hits make no sign. The signs of each document are kept in ``folder``, as they are
    read twice.
    """

    def count(batches):
        words_in = functools.lru_cache(CACHED_WORDS)(lambda token: words_of(token, model.value))
        for some in slices(batches):
            keys, found = [], []
            for text in some.column(1).to_pylist():
                tokens = text.lower().split()
                runs = zip(tokens, tokens[1:], tokens[2:], strict=False) if len(tokens) > 2 else [tokens]
                keys.append(min(xxhash.xxh64_intdigest(" ".join(run)) for run in runs) >> 1)
                words = set().union(apart(text.lower(), model.value),
                                    *map(words_in, set(tokens)))
                found.append(list(set(itertools.chain.from_iterable(map(signs, words)))))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), some.column(2),
                                              pa.array(found, pa.list_(pa.string()))], ["key", "label", "signs"])

    rows = map_texts(texts, count, "key long, label int, signs array<string>")
    rows = written(rows.groupBy("key").agg(F.max(F.struct("label", F.array_sort("signs"))).alias("row")).select(
        "row.label", F.col("row.col2").alias("signs")), folder)
    toxic, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).head()
    share = toxic / max(total, 1)
    certain = (F.sum("label") + strength * share) / (F.count("*") + strength)
    found = rows.select("label", F.explode("signs").alias("sign")).groupBy("sign").agg(
        certain.alias("p"), F.sum("label").alias("n")).where("p > 0.4 AND n > 2")
    return {r.sign: r.p for r in found.select("sign", "p").toLocalIterator()}


class Certainty(dict):
    """How surely a token marks a toxic document, remembered for a fixed number of tokens."""

    def __init__(self, weights: dict[str, float], model: list[float]):
        super().__init__()
        self.model = model
        self.words = {sign: p for sign, p in weights.items() if sign[-1] != "-"}
        self.possible = may_hold(sign.rstrip("-") for sign in weights)
        self.starts = [(n, {s[:-1]: p for s, p in weights.items() if s[-1] == "-" and len(s) == n + 1}) for n in PREFIXES]

    def of_word(self, word: str) -> float:
        p = self.words.get(word, 0.0)
        for n, starts in self.starts:
            if word[:n] in starts:
                p = max(p, starts[word[:n]])
        return p

    def __missing__(self, token: str) -> float:
        p = 0.0
        if self.possible.search(token):
            p = max(map(self.of_word, words_of(token, self.model)), default=0.0)
        if len(token) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[token] = p
        return p

    def evidence(self, text: str) -> tuple[float, float, float]:
        """The surest word of the text, all its signs together (both as log odds), and its length on a log scale."""
        text = text.lower()
        tokens = text.split()
        certain = [p for p in map(self.__getitem__, set(tokens)) if p]
        certain += filter(None, map(self.of_word, apart(text, self.model)))
        odds = [math.log(p / (1 - p)) + 1 for p in certain]
        return max(odds, default=0.0), min(sum(odds), 20.0), math.log1p(len(tokens)) if odds else 0.0


def evidence(texts: DataFrame, weights, model) -> DataFrame:
    """``doc_id``, the three numbers of :meth:`Certainty.evidence` and the columns after the text."""

    def look(batches):
        certainty = Certainty(weights.value, model.value)
        for some in slices(batches):
            found = np.array([certainty.evidence(text) for text in some.column(1).to_pylist()], float).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([some.column(0), *map(pa.array, found.T), *some.columns[2:]],
                                             ["doc_id", "surest", "together", "length", *some.schema.names[2:]])

    numbers = [T.StructField(name, T.DoubleType()) for name in ("surest", "together", "length")]
    return map_texts(texts, look, T.StructType([texts.schema[0], *numbers, *texts.schema[2:]]))


def scale(found: DataFrame) -> np.ndarray:
    """Weights that turn evidence into a probability, by logistic regression over labelled documents with signs."""
    rows = np.array([tuple(r) for r in found.where("surest > 0").select(
        "surest", "together", "length", "label").toLocalIterator()], float).reshape(-1, 4)
    facts, label = np.column_stack([rows[:, :3], np.ones(len(rows))]), rows[:, 3]
    return ascend(lambda w: facts.T @ (label - sigmoid(facts @ w)) / max(len(rows), 1) - 1e-3 * w * [1, 1, 1, 0],
                  np.array([1.0, 0.0, 0.0, -1.0]), 800 if len(rows) else 0, 0.05)


class ToxicityModel:
    """What scoring needs, fitted once: the character model, the signs of toxic text and the scale of the score.

    The signs come from at most ``most_labelled`` documents of ``labels`` (``doc_id``, ``toxic``) for which
    ``usable`` holds, the character model from all documents.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, usable: Column | None = None, most_labelled: int = 10_000):
        context = docs.sparkSession.sparkContext
        self.characters = context.broadcast(character_model(character_counts(docs)))
        folder = run_folder(docs.sparkSession, "toxicity")
        sample = written(labelled_texts(docs, labels, "toxic", F.lit(True) if usable is None else usable,
                                        most_labelled), f"{folder}/labelled")
        self.weights = context.broadcast(sign_weights(sample, self.characters, f"{folder}/signs"))
        self.scale = scale(evidence(sample, self.weights, self.characters)).tolist()

    def scores(self, texts: DataFrame) -> DataFrame:
        """``doc_id``, ``score`` (0 to 1, higher is likelier toxic) and what ``texts`` has after ``doc_id`` and ``text``.

        Texts without signs score 0, so null and empty ones do, and so does everything where no labels were given.
        Repeated rows score alike.
        """
        surest, together, length, constant = self.scale
        odds = surest * F.col("surest") + together * F.col("together") + length * F.col("length") + constant
        score = F.when(F.col("surest") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0).alias("score")
        return evidence(texts, self.weights, self.characters).select("doc_id", score, *texts.columns[2:])


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with the same columns."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"))
    return ToxicityModel(docs, labels).scores(rows).where(F.col("score") < threshold).select("own.*")


def toxicity_job(spark: SparkSession, root: str, threshold: float = TOXIC_FROM) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labelled ones."""
    held_out = fold(4) == 2
    docs = read_table(spark, root, "documents")
    found = ToxicityModel(docs, read_table(spark, root, "labels"), ~held_out).scores(id_and_text(docs))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
