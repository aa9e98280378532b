"""Classifiers by held-out accuracy, the mix by its targets, vectors and hosts against brute force."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortica.llm import close_vectors, host_trust, line_quality, source_mix, toxicity


@pytest.mark.parametrize("job,label,least", [
    (line_quality.quality_job, "quality", 0.95), (toxicity.toxicity_job, "toxic", 0.9)])
def test_held_out_accuracy(spark, root, job, label, least):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = [r for r in job(spark, root).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert len(rows) > 50 and np.mean([r.predicted == labels[r.doc_id] for r in rows]) >= least


def test_disguised_words_are_restored(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = toxicity.character_model(toxicity.character_counts(docs))
    assert [toxicity.restore(word, model) for word in ("1d10t", "m0r0n", "i.d.i.o.t", "idioooot", "tr@sh")] == [
        "idiot", "moron", "idiot", "idiot", "trash"]
    assert toxicity.apart("what an i d i o t he is", model) == {"idiot"}


def test_the_decoder_finds_the_likeliest_of_all_readings():
    rng = np.random.default_rng(6)
    model = np.log(rng.dirichlet(np.full(toxicity.SYMBOLS, 0.05), toxicity.SYMBOLS**3) + 1e-9).ravel().tolist()

    def readings(text, state=0, score=0.0, said=""):
        """All readings of a text without repeated characters."""
        if not text:
            yield score + model[state * toxicity.SYMBOLS], said
            return
        letters, gap = toxicity.readings(text[0])
        for letter, (code, cost) in letters.items():
            gram = state * toxicity.SYMBOLS + code
            yield from readings(text[1:], gram % toxicity.SYMBOLS**3, score + cost + model[gram], said + letter)
            if said.replace(" ", "")[-1:] == letter and said[-1] == letter:
                yield from readings(text[1:], state, score + toxicity.REPEAT + cost, said)
        if gap is not None:
            gram = state * toxicity.SYMBOLS
            yield from readings(text[1:], state, score + gap, said)
            yield from readings(text[1:], gram % toxicity.SYMBOLS**3, score + gap + model[gram], said + " ")

    for _ in range(60):
        text = "".join(rng.permutation(list("01345@$!*-ail"))[:6])
        assert toxicity.restore(text, model) == max(readings(text))[1].strip()


@pytest.fixture(scope="module")
def score_of(spark, root):
    """Scores of made-up texts by a model fitted on the given documents and on made-up ones that say 'hate' or 'git'."""
    said = [(10**6 + i, f"{a}{b}o {('hate', 'git')[i % 2]} {b}{a}u") for i, (a, b) in enumerate(
        itertools.product("bdfglm", "aeiou"))]
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame(said, "doc_id bigint, text string"))
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic").union(
        spark.createDataFrame([(i, 1) for i, _ in said], "doc_id bigint, toxic int"))
    model = toxicity.ToxicityModel(docs, labels)

    def score(texts):
        rows = model.scores(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
        return {texts[r.doc_id]: r.score for r in rows}

    return score


def test_insults_with_letters_set_apart_score(score_of):
    # Made up for the test.
    insults = ["you are a m o r o n", "y o u i d i o t", "i d i o t", "he said \"i d i o t\" to me", "so\ni d i o t\nhe is",
               "i\td\ti\to\tt", "what a g i t", "i  d  i  o  t !", "1 d 1 0 t", "m.o.r.o.n.y.o.u"]
    assert [text for text, score in score_of(insults).items() if not score] == []
    assert not any(score_of(["a b c d", "x y", "- - -", "1 2 3 4 5 6", "a | b | c", " \n "]).values())


def test_disguised_insults_score(score_of):
    # Made up for the test.
    insults = ["1d107", "h473", "stuupid", "you 1d107!", "(m0r0n)", "$cum", "idioooot", "tr@sh", "tr*sh", "mmoron", "l-o-s-e-r"]
    assert [text for text, score in score_of(insults).items() if not score] == []
    assert not any(score_of(["2024", "3.50 $", "10:45", "letter", "hello!!", "well-known", "1" * 5_000]).values())


def test_documents_called_toxic_are_dropped(spark, root, monkeypatch):
    class TenScores:
        def __init__(self, *_):
            pass

        def scores(self, texts):
            return texts.select("doc_id", (F.col("doc_id") % 10 / 10).alias("score"), *texts.columns[2:])

    monkeypatch.setattr(toxicity, "ToxicityModel", TenScores)
    called = {r.doc_id for r in toxicity.toxicity_job(spark, root).where("predicted = 1").collect()}
    docs, labels = (spark.read.parquet(f"{root}/{table}.parquet") for table in ("documents", "labels"))
    assert called and called.isdisjoint(r.doc_id for r in toxicity.without_toxic(docs, labels).collect())


def test_classifiers_on_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows)
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, 1), (6, None, None), (None, 1, 1)],
                                   "doc_id bigint, quality int, toxic int")
    for given in (labels, labels.limit(0)):
        for scores in (line_quality.quality(docs, given),
                       toxicity.ToxicityModel(docs, given).scores(docs.selectExpr("doc_id", "coalesce(text, '') AS text"))):
            assert all(0 <= r.score <= 1 for r in scores.collect()) and scores.count() == len(odd_rows)
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_the_fit_takes_no_more_lines_than_it_may(spark):
    # Made-up texts of 1 to 9 lines, and one that alone has too many.
    rows = [(i, "\n".join("abc" for _ in range(1 + i % 9)).encode(), i % 2) for i in range(50)] + [(99, b"\n" * 500, 1)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text binary, label int")
    lines, labels = line_quality.labelled_lines(texts, 100)
    assert 90 < len(lines.sizes) <= 100 and len(labels) == len(lines.per_document) > 10
    assert len(line_quality.labelled_lines(texts, 10_000)[1]) == 51


def test_chains_equal_enumeration():
    rng = np.random.default_rng(0)
    scores, joint = rng.normal(size=6), rng.normal(size=(2, 2))
    got, _ = line_quality.Chains(np.array([2, 4])).marginals(scores, joint)
    for start, n in ((0, 2), (2, 4)):
        weight = {path: np.exp(sum(s for s, y in zip(scores[start:start + n], path, strict=True) if y)
                               + sum(joint[a, b] for a, b in itertools.pairwise(path)))
                  for path in itertools.product((0, 1), repeat=n)}
        want = [sum(w for path, w in weight.items() if path[i]) / sum(weight.values()) for i in range(n)]
        assert np.allclose(got[start:start + n], want)


def test_mix_reaches_its_targets(documents, odd_rows):
    rows = [(i, "w " * (1 + i % 50), "abcdef"[i % 7 % 6]) for i in range(10, 3_000)] + odd_rows[:5]
    taken, _ = source_mix.mixing_plan(documents(rows))
    sources: dict = {}
    for r in taken.collect():
        assert 0 <= r.copies <= 2
        words, _, _ = sources.get(r.source, (0, 0, 0))
        sources[r.source] = (words + r.size * r.copies, r.target, r.source_size)
    assert all(abs(words - target) <= max(0.005 * target, 2) for words, target, _ in sources.values())
    assert abs(sum(t for _, t, _ in sources.values()) - 1.5 * sum(s for _, _, s in sources.values())) < 1e-6
    assert sorted(map(str, taken.collect())) == sorted(map(str, source_mix.mixing_plan(documents(rows))[0].collect()))
    mixed = source_mix.mix(documents(rows))
    assert mixed.columns == documents(rows).columns and mixed.count() == sum(r.copies for r in taken.collect())
    assert source_mix.mixing_plan(documents([]))[0].count() == 0


def test_a_source_taken_twice_gives_no_third_copy_of_empty_documents(documents):
    # The second source may take more than twice its size, and stops there.
    rows = [(i, "word " * 5, "a") for i in range(50)] + [(100, "one", "b"), (101, "", "b"), (102, None, "b")]
    mixed = source_mix.mix(documents(rows), weights=(1, 1), budget=1.9)
    assert {r.doc_id: r["count"] for r in mixed.where("source = 'b'").groupBy("doc_id").count().collect()} == {
        100: 2, 101: 2, 102: 2}


def smallest_reached(near):
    """The smallest row that links reach, for every row of a square matrix of links."""
    reached = np.arange(len(near))
    while True:
        lower = np.where(near | np.eye(len(near), dtype=bool), reached, len(near)).min(axis=1)
        if (lower == reached).all():
            return reached
        reached = lower


@pytest.mark.parametrize("kind", ["float", "double"])
def test_close_vectors_equal_brute_force(spark, kind):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres, *(centres[:k] + rng.normal(size=(k, 16)) * 0.1 for k in (3, 9, 9, 30))])
    vectors = np.concatenate([vectors, vectors[:5], vectors[:5] * 3]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None, 1.0]), (None, vectors[0].tolist()), (905, [])]
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    table = spark.createDataFrame(rows + odd, f"vec_id bigint, embedding array<{kind}>")
    want, component = near.sum(axis=1) - 1, smallest_reached(near)
    for block, hashing in ((1_000, None), (4, None), (1_000, close_vectors.Hashing(60, 6))):
        found = {r.vec_id: r for r in close_vectors.close_vectors(table, hashing=hashing, block=block).collect()}
        assert len(found) == len(rows) + len(odd)
        got = np.array([found[i].n_links for i in range(len(rows))])
        assert (got <= want).all() and got.sum() >= 0.97 * want.sum()
        assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 905))
        assert all(found[i].kept == (found[i].component_id == i) for i in range(len(rows)))
        if hashing:  # so many tables miss nothing here
            assert (got == want).all() and [found[i].component_id for i in range(len(rows))] == component.tolist()
    assert close_vectors.close_vectors(table.limit(0)).count() == 0


def test_a_large_group_of_close_vectors_has_exact_link_counts(spark):
    rng = np.random.default_rng(2)
    group = rng.normal(size=24) + rng.normal(size=(1_500, 24)) * 0.17
    vectors = np.concatenate([group, rng.normal(size=(3_000, 24))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = close_vectors.close_vectors(table, hashing=close_vectors.Hashing(12, 2), block=400).orderBy("vec_id").collect()
    assert near.sum() > 1_000_000 and [r.n_links for r in found] == (near.sum(axis=1) - 1).tolist()
    assert [r.component_id for r in found] == smallest_reached(near).tolist()


def test_more_vectors_take_more_hashes_and_tables():
    small, large = (close_vectors.Hashing.sized(n, 0.95) for n in (50_000, 10**9))
    assert (small.tables, small.hashes) == (7, 4) and large.hashes > 10 and 40 < large.tables < 100
    assert close_vectors.Hashing.sized(0, 0.95).tables >= 1


def test_hosts_are_judged_by_rules_then_by_links(spark):
    link = '<a class="x" href="https://{}/p">made up</a>'
    pages = spark.createDataFrame([
        (1, "http://www.Example.com/en/x?q=/a", None), (2, "http://example.com/en/", None),
        (3, "http://sub.shop.com#/en/", None), (4, "https://bad.net/es/1", None), (5, "https://suspect.org/", link.format("bad.net")),
        (6, "https://friend.org/a", link.format("bad.net") + link.format("other.org")),
        (7, "https://good.com/", link.format("friend.org") * 9), (8, "no url", link.format("bad.net")), (9, None, None)],
        "page_id bigint, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_trust.judge_pages(pages).collect()}
    assert got[1] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert got[2] == ("example.com", "/en/", "example.com/en/", "block")
    assert got[3] == ("sub.shop.com", "", None, "allow")
    assert got[4][2:] == ("net/es/", "block")
    assert got[5][2:] == (None, "block") and got[6][3] == "allow"
    assert got[8] == got[9] == ("", "", None, "allow")
    assert host_trust.judge_pages(pages.limit(0)).count() == 0


def test_an_address_within_a_local_link_is_no_link(spark):
    # Made-up links.
    html = "".join(f'<a href="{href}">x</a>' for href in (
        "/go?u=http://bad.net/x", "page#http://bad.net", "//CDN.org/a", "HTTPS://Other.org?x", "mailto:a@b.c", "x://z.org:80/"))
    pages = spark.createDataFrame([("http://shop.org/", html)], "url string, html string")
    assert {r.target for r in host_trust.host_links(pages).collect()} == {"cdn.org", "other.org", "z.org:80"}


def test_ranks_equal_the_solved_equations(spark, tmp_path):
    rng = np.random.default_rng(4)
    n = rng.integers(0, 4, (12, 12)) * (rng.random((12, 12)) < 0.3) * (1 - np.eye(12, dtype=int))
    seeds = np.where(np.arange(12) < 3, 1.0, 0.0), np.where(np.arange(12) == 11, 1.0, 0.0)
    links = spark.createDataFrame([(str(a), str(b), int(n[a, b])) for a, b in np.argwhere(n)], "source string, target string, n long")
    start = spark.createDataFrame([(str(i), float(t), float(d)) for i, (t, d) in enumerate(zip(*seeds, strict=True))],
                                  "host string, trust double, distrust double")
    found = {r.host: (r.trust, r.distrust) for r in host_trust.spread(links, start, str(tmp_path), close=1e-9).collect()}
    for kind, (seed, out) in enumerate(zip(seeds, (n, n.T), strict=True)):
        onward = out / np.maximum(out.sum(axis=1, keepdims=True), 1)
        want = np.linalg.solve(np.eye(12) - 0.85 * onward.T, 0.15 * seed / 4)
        reached = [found.get(str(i), (0.0, 0.0))[kind] for i in range(12)]
        np.testing.assert_allclose(reached, want, atol=1e-7)


def test_pipeline_stages_keep_the_columns(spark, root):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns
