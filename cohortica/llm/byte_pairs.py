"""Encoding documents with a byte-level BPE tokenizer, and decoding them again.

A text is cut before each white space that follows other text: no token crosses such a place, so the chunks are
encoded on their own and remembered. The chunks that a worker has not met are merged together: the symbols of all
their words lie in one flat array, and each round finds the ranks of neighbouring symbols by binary search over the
sorted pair keys and merges the lowest-ranked pair of every word.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.tables import WHITE_SPACE, cut, id_and_text, map_texts, slices
from cohortica.sources.tables import read_table

# The split pattern of byte-level BPE.
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
CHUNK = re.compile(rf"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
CHUNK_START = re.compile(rf"(?<=[^{WHITE_SPACE}])[{WHITE_SPACE}]")
SPACES_MEET = re.compile(rf" (?:[{WHITE_SPACE}]|$)")
NO_MERGE = np.iinfo(np.int64).max
CACHED_CHUNKS = 100_000
CACHED_LENGTH = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others follow from code point 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairs:
    """The vocabulary of one tokenizer file, with its merges as sorted arrays."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, byte_of = parts["model"], byte_characters()
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if model["type"] != "BPE" or parts["normalizer"] or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError("only plain byte-level BPE files are supported")
        vocabulary = model["vocab"] | added
        self.size = max(vocabulary.values()) + 1
        self.pieces = [b""] * self.size
        for token, number in vocabulary.items():
            self.pieces[number] = (bytes(byte_of[c] for c in token) if all(c in byte_of for c in token)
                                   else token.encode())
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.byte_ids[byte] = model["vocab"][character]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.special = {content: np.array([number], "<u4").tobytes() for content, number in added.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_MERGE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The packed token ids of each word (none of them empty)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[bytes] = [b""] * len(words)
        ranks = np.full(len(symbols), NO_MERGE)  # of each symbol with the next one of its word
        inner = np.flatnonzero(word[:-1] == word[1:])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            lowest = np.minimum.reduceat(ranks, starts)
            if (ended := lowest == NO_MERGE).any():
                packed = symbols[np.repeat(ended, sizes)].astype("<u4").tobytes()
                ends = np.cumsum(sizes[ended]) * 4
                for number, start, end in zip(word[starts[ended]].tolist(), np.r_[0, ends[:-1]].tolist(), ends.tolist(),
                                              strict=False):
                    done[number] = packed[start:end]
                stay = np.repeat(~ended, sizes)
                symbols, word, ranks = symbols[stay], word[stay], ranks[stay]
                sizes, lowest = sizes[~ended], lowest[~ended]
                if not len(symbols):
                    break
            hit = ranks == np.repeat(lowest, sizes)
            # Of pairs that overlap (as in a run of one symbol) every other one merges, from the left.
            places = np.flatnonzero(hit)
            first = np.r_[True, (np.diff(places) > 1) | (word[places[1:]] != word[places[:-1]])]
            since = np.arange(len(places)) - np.maximum.accumulate(np.where(first, np.arange(len(places)), 0))
            places = places[since % 2 == 0]
            symbols[places] = self.merged[ranks[places]]
            stay = np.ones(len(symbols), bool)
            stay[places + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[places] = True
            changed[np.maximum(places - 1, 0)] = True
            changed[np.maximum(places - 2, 0)] = True  # the one before a pair that has just merged as well
            symbols, word, ranks, changed = symbols[stay], word[stay], ranks[stay], np.flatnonzero(changed[stay])
            ranks[changed] = NO_MERGE
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return done

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The packed token ids of texts that no token reaches beyond."""
        split = [[part.encode() for part in SPLIT.findall(chunk)] for chunk in chunks]
        words = list(set(itertools.chain.from_iterable(split)))
        ids = dict(zip(words, self.merge(words), strict=True))
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]


@functools.lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """One vocabulary per worker, however many partitions it works on."""
    return BytePairs(definition)


class Encoder:
    """Encodes texts and remembers the ids of chunks, up to a fixed number of them."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.known: dict[str, bytes] = {}  # by chunk
        self.after_space: dict[str, bytes] = {}  # by chunk without the one space that starts it

    def learn(self, known: dict[str, bytes], chunks: Iterable[str], prefix: str) -> dict[str, bytes]:
        """``known`` with all of ``chunks``; long chunks come in a copy that is not kept."""
        missing = list(set(chunks).difference(known))
        if not missing:
            return known
        new = dict(zip(missing, self.pairs.encode_chunks([prefix + c for c in missing]), strict=True))
        if len(known) + len(new) > CACHED_CHUNKS or any(len(c) > CACHED_LENGTH for c in new):
            everything = known | new
            if len(known) > CACHED_CHUNKS // 2:
                known.clear()
            known.update((c, ids) for c, ids in itertools.islice(new.items(), CACHED_CHUNKS // 2)
                         if len(c) <= CACHED_LENGTH)
            return everything
        known.update(new)
        return known

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed token ids (little-endian, four bytes each) of every text."""
        plans, single, spaced = [], set(), set()
        for text in texts:
            plan: list[tuple[bool | None, list[str]]] = []
            for part in self.pairs.special_pattern.split(text) if self.pairs.special else [text]:
                if part in self.pairs.special:
                    plan.append((None, [part]))
                elif part:
                    for piece in cut(part, CHUNK_START):
                        if SPACES_MEET.search(piece):
                            plan.append((False, CHUNK.findall(piece)))
                            single.update(plan[-1][1])
                        else:
                            first, *rest = piece.split(" ")
                            plan += [(False, [first] if first else []), (True, rest)]
                            single.update(plan[-2][1])
                            spaced.update(rest)
            plans.append(plan)
        tables = {None: self.pairs.special, False: self.learn(self.known, single, ""),
                  True: self.learn(self.after_space, spaced, " ")}
        return [b"".join(itertools.chain.from_iterable(map(tables[kind].__getitem__, chunks) for kind, chunks in plan))
                for plan in plans]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``token_ids`` of every document under the tokenizer in ``tokenizer_file``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers (``numpy.frombuffer(ids, "<u4")``). They
    equal those of the tokenizers library without added special tokens; a special token's string inside a text
    becomes that token. A null or empty text has no tokens; repeated rows are each encoded.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches):
        encoder = Encoder(byte_pairs(definition))
        for some in slices(batches, 2 << 20):
            ids = encoder.encode(some.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])

    return map_texts(id_and_text(docs), encode, "doc_id long, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (with ``doc_id`` and ``token_ids``) as ``doc_id``, ``n_tokens``, ``token_ids`` and ``text``.

    Special tokens are kept as their strings; bytes that are no UTF-8 become replacement characters; null ids
    give an empty text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def decode(batches):
        pieces = byte_pairs(definition).pieces
        for some in slices(batches, 2 << 20):
            texts = [b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                     for ids in some.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "token_ids", "n_tokens", "text"])

    rows = encoded.select("doc_id", F.coalesce("token_ids", F.lit(b"")).alias("token_ids"))
    rows = rows.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))
    return rows.mapInArrow(decode, "doc_id long, token_ids binary, n_tokens long, text string")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoding_round_trip_job(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    tokenizer_file = tokenizer_file or default_tokenizer()
    encoded = encode_documents(read_table(spark, root, "documents"), tokenizer_file)
    return decode_documents(encoded, tokenizer_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
