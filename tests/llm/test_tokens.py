"""Token counts and encodings equal those of the tokenizers' own libraries."""

import hashlib
import os
import random

import numpy as np
import pytest

from cohortica.llm import byte_pairs, token_counts
from cohortica.llm.tables import cut

PIECES = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "aaaa", "Hello", "é", "12", "³", "'s", "'ll", "!!!",
          "<|endoftext|>", "漢字", "😀", "　", "▁", "<s>", "\r\n", "x"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(5)
    return ["".join(choose.choices(PIECES, k=choose.randint(0, 15))) for _ in range(5_000)] + [
        "", " ", "a" * 3_000, " " * 2_000, "abab" * 500]


def test_counts_equal_the_library(texts):
    with open(tokenizer("piece_bpe_32k.model"), "rb") as file:
        model = token_counts.load_model(file.read())
    lengths = token_counts.Lengths(model, {})
    got = [sum(sum(map(lengths.__getitem__, words)) for words in token_counts.pre_tokens(text)) for text in texts]
    assert got == [len(model.encode(text)) for text in texts]


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    got = [np.frombuffer(ids, "<u4").tolist() for ids in byte_pairs.Encoder(pairs).encode(texts)]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [b"".join(map(pairs.pieces.__getitem__, ids)).decode() for ids in got] == texts


def test_long_texts_are_cut_between_words():
    text = "word " * 1_000
    parts = list(cut(text, token_counts.BEFORE_SPACE, 100))
    assert "".join(parts) == text and len(parts) > 10 and all(p[0] == " " for p in parts[1:])


def test_jobs_on_odd_rows(documents, odd_rows):
    docs = documents(odd_rows)
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert counts[2].n_tokens == counts[3].n_tokens == counts[2].n_bytes == 0 and counts[6].n_tokens > 30_000
    encoded = byte_pairs.encode_documents(docs, tokenizer("byte_bpe_50k.json"))
    decoded = byte_pairs.decode_documents(encoded, tokenizer("byte_bpe_50k.json")).collect()
    digest = sorted(hashlib.sha256((text or "").encode()).hexdigest() for _, text, _ in odd_rows)
    assert sorted(hashlib.sha256(r.text.encode()).hexdigest() for r in decoded) == digest
    assert token_counts.count_tokens(documents([]), tokenizer("piece_bpe_32k.model")).count() == 0
    assert byte_pairs.encode_documents(documents([]), tokenizer("byte_bpe_50k.json")).count() == 0
