"""Counting the tokens that a SentencePiece model gives each document.

No merge of such a model joins a space with the character before it, so a text's token count is the sum over its
pre-tokens (a run of spaces and the word after it). Most words of a corpus are a few frequent ones. Their token
counts travel to every task in one compact table; every other word is encoded where it occurs and kept in the
worker's cache. No shuffle moves the pre-tokens.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.tables import cut, id_and_text, map_texts, run_folder, slices, written
from cohortica.sources.tables import read_table

PRE_TOKENS = re.compile(" +[^ ]*")
BEFORE_SPACE = re.compile("(?<=[^ ]) ")
CACHED_WORDS = 200_000
CACHED_LENGTH = 64


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of ``text`` in lists, each without its first space."""
    if text:
        for piece in cut(" " + text.replace("▁", " "), BEFORE_SPACE):
            if "  " in piece or piece[-1] == " ":
                yield [word[1:] for word in PRE_TOKENS.findall(piece)]
            else:
                yield piece[1:].split(" ")


def load_model(model: bytes):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any("▁" in piece.lstrip("▁") for piece in pieces) or processor.encode("  a") == processor.encode("a"):
        raise ValueError("the model joins words or drops spaces, so its counts are no sums over words")
    return processor


class Lengths(dict):
    """Token count by pre-token: the frequent ones stay, others are encoded when missed and kept for a while."""

    def __init__(self, processor, frequent: dict[str, int]):
        super().__init__(frequent)
        self.processor, self.frequent = processor, frequent

    def __missing__(self, word: str) -> int:
        n = len(self.processor.encode(word)) if word else 1
        if len(word) <= CACHED_LENGTH:
            if len(self) >= len(self.frequent) + CACHED_WORDS:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def frequent_words(docs: DataFrame, share: float) -> list[str]:
    """Words that make up at least ``share`` of all words, by a count in blocks.

    A block reports the words above that share of its own words, at most ``1 / share`` of them. Only these
    reports are summed, and a word stays if the reports alone hold half the share of the corpus. The table
    therefore never has more than ``2 / share`` words, whatever the size of the corpus.
    """

    def reports(batches):
        for block in slices(batches, 16 << 20):
            words: Counter[str] = Counter()
            for text in block.column(1).to_pylist():
                for some in pre_tokens(text):
                    words.update(some)
            total = words.total()
            kept = {w: n for w, n in words.items() if n >= max(2, share * total) and len(w) <= CACHED_LENGTH}
            yield pa.RecordBatch.from_pydict({"word": [None, *kept], "n": [total, *kept.values()]})

    folder = run_folder(docs.sparkSession, "token_counts")
    found = written(map_texts(docs, reports, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                    f"{folder}/words")
    total = found.where("word IS NULL").head()
    if total is None:
        return []
    frequent = found.where(F.col("word").isNotNull() & (F.col("n") >= total.n * share / 2))
    return [r.word for r in frequent.select("word").collect()]


def count_tokens(docs: DataFrame, model_file: str, share: float = 5e-5) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document under the model in ``model_file``.

    The counts equal those of the sentencepiece library for the whole text, without begin and end tokens. A null
    or empty text has no bytes and no tokens; repeated rows are each counted; other columns are not read.
    """
    docs = id_and_text(docs)
    with open(model_file, "rb") as file:
        model = file.read()
    lengths = Lengths(load_model(model), {})
    frequent = docs.sparkSession.sparkContext.broadcast({w: lengths[w] for w in frequent_words(docs, share)})

    def count(batches):
        lengths = Lengths(load_model(model), frequent.value)
        for some in slices(batches):
            texts = some.column(1)
            totals = [sum(sum(map(lengths.__getitem__, words)) for words in pre_tokens(text))
                      for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.compute.binary_length(texts).cast(pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return map_texts(docs, count, "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, root: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of all documents, and which of them exceed a context of ``limit`` tokens."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(read_table(spark, root, "documents"), model_file)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
