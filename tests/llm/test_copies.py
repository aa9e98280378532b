"""Exact copies, near copies and repeated passages against brute force."""

import collections
import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from cohortica.llm import exact_copies, repeated_passages, simhash
from cohortica.llm.components import components

LAST = 10**9  # stands for a null id, which comes last


def test_exact_copies_of_odd_rows_even_with_colliding_digests(documents, odd_rows):
    groups = collections.defaultdict(list)
    for i, text, _ in odd_rows:
        text = text or ""
        groups[re.sub(r"[\x20\x09-\x0D]+", "", text)].append((-len(text), LAST if i is None else i))
    want = collections.Counter((i, min(rows)[1], len(rows)) for rows in groups.values() for _, i in rows)
    docs = documents(odd_rows)
    for digest in (exact_copies.sha256, lambda body: F.lit("same")):
        found = exact_copies.exact_copies(docs, digest).collect()
        got = [(LAST if r.doc_id is None else r.doc_id, LAST if r.keep_id is None else r.keep_id, r.group_size)
               for r in found]
        assert collections.Counter(got) == want
        assert sum(r.kept for r in found) == len(groups)
    assert exact_copies.exact_copies(documents([])).count() == 0


def test_rows_that_stay_keep_their_columns(documents, odd_rows, spark, tmp_path):
    documents(odd_rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    stays = exact_copies.without_copies(docs)
    assert stays.columns == docs.columns and stays.count() == 6


def test_later_documents_hit_those_of_earlier_calls(documents, spark, tmp_path):
    def call(name, rows, digest=exact_copies.sha256, state="state"):
        path = str(tmp_path / name)
        if rows:
            documents([(i, text, "a") for i, text in rows]).write.parquet(path)
        found = exact_copies.exact_copies(spark.read.parquet(path), digest, str(tmp_path / state)).collect()
        return {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found}

    first = {5: (5, 1, True), 6: (6, 2, True), 7: (6, 2, False)}
    assert call("monday", [(5, "a b"), (6, "c"), (7, "c")]) == first
    # Longer or smaller ones come too late to stay.
    assert call("tuesday", [(1, "a  b"), (2, "new"), (3, "c"), (4, None)]) == {
        1: (5, 2, False), 2: (2, 1, True), 3: (6, 3, False), 4: (4, 1, True)}
    assert {i: kept for i, (_, _, kept) in call("tuesday", None).items()} == {1: False, 2: True, 3: False, 4: True}
    assert {i: kept for i, (_, _, kept) in call("monday", None).items()} == {5: True, 6: True, 7: False}
    # Texts of earlier calls tell clashing digests apart.
    assert call("a", [(1, "a")], lambda body: F.lit("same"), "other") == {1: (1, 1, True)}
    assert call("b", [(2, "b"), (3, "a")], lambda body: F.lit("same"), "other") == {2: (2, 1, True), 3: (1, 2, False)}
    tuesday = spark.read.parquet(str(tmp_path / "tuesday"))
    assert {r.doc_id for r in exact_copies.without_copies(tuesday, str(tmp_path / "state")).collect()} == {2, 4}


def test_fingerprint_of_few_words():
    assert simhash.fingerprint(b" \n", 3) == 0
    assert simhash.fingerprint(b"One Two", 3) == simhash.fingerprint(b"one\ttwo", 3) == simhash.xxhash.xxh64_intdigest(
        b"one two", 42)


def test_near_copies_equal_brute_force(spark, documents, odd_rows):
    choose = random.Random(3)
    marks = [choose.getrandbits(64) for _ in range(60)]
    for _ in range(500):  # chains of close fingerprints, among them many that differ in few places
        marks.append(marks[choose.randrange(len(marks))] ^ sum(1 << choose.randrange(12) for _ in range(2)) % (1 << 64))
    marks = sorted(set(marks))
    rows = [(int(np.uint64(m).view(np.int64)), i) for i, m in enumerate(marks)]
    found = simhash.links(spark.createDataFrame(rows, "fingerprint bigint, id bigint"), 2).collect()
    label = list(range(len(marks)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(marks):
        for j, b in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 2:
                label[max(root(i), root(j))] = min(root(i), root(j))
    want = [root(i) for i in range(len(marks))]
    label = list(range(len(marks)))
    for r in found:
        assert (marks[r.a] ^ marks[r.b]).bit_count() <= 2
        label[max(root(r.a), root(r.b))] = min(root(r.a), root(r.b))
    assert [root(i) for i in range(len(marks))] == want
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(documents(odd_rows)).collect()}
    assert groups[8] == groups[1] == groups[None] == 1 and groups[2] == groups[3] == groups[5] == 2
    assert simhash.near_duplicates(documents([])).count() == 0


def test_an_id_on_two_texts_costs_no_group_its_last_document(documents):
    rows = [(5, "a b c d", "x"), (6, "a b c d", "x"), (3, "e f g h", "x"), (5, "e f g h", "x"), (None, "i", "x")]
    left = simhash.without_near_duplicates(documents(rows)).collect()
    assert {r.text for r in left} == {"a b c d", "e f g h", "i"} and 6 not in {r.doc_id for r in left}


def test_components_of_a_long_chain(spark, tmp_path):
    order = list(range(200))
    random.Random(1).shuffle(order)
    rows = [*zip(order, order[1:], strict=False), (500, 501), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(rows, "a bigint, b bigint"), str(tmp_path)).collect()
    assert {r.id: r.component for r in found} == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def without_repeated(texts, length):
    """Brute force: (bytes removed, runs, digest of the rest) of each text."""
    starts = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i + 1:i + length + 1] = True
        left = np.frombuffer(text, np.uint8)[~gone[1:-1]].tobytes()
        yield int(gone.sum()), int((np.diff(gone.astype(int)) > 0).sum()), hashlib.sha256(left).hexdigest()


def test_repeated_passages_equal_brute_force(documents, odd_rows, monkeypatch):
    choose = random.Random(2)
    words = ["".join(choose.choices("abcdeé", k=5)) for _ in range(40)]
    passage = [" ".join(choose.choices(words, k=n)) for n in (20, 21, 40, 90)]
    rows = [(i, " ".join(choose.choices([*passage, *words], k=choose.randint(1, 12))), "a") for i in range(10, 60)]
    rows += odd_rows
    texts = [(text or "").encode() for _, text, _ in rows]
    want = collections.Counter(without_repeated(texts, 120))
    for hot in (2_000, 1):  # by sorting, and by counting windows
        monkeypatch.setattr(repeated_passages, "HOT_CORE", hot)
        found = repeated_passages.without_repeats(documents(rows), length=120).collect()
        assert collections.Counter(
            (sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in found) == want
    assert repeated_passages.without_repeats(documents([])).count() == 0
