"""Hard negatives against all scores, whitening against a plain eigendecomposition."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortica.llm.hard_negatives import hard_negatives, segment_counts, summary
from cohortica.llm.whitening import whiten

VECTORS = "vec_id bigint, embedding array<double>, label int, score string, packed int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, a third of them equal, and odd ones."""
    random.seed(3)
    out = []
    for i in range(400):
        centre = i % 4
        vector = [random.gauss(0.6 * (k % 4 == centre), 0.2) for k in range(13)]
        out.append((i, [0.25] * 13 if i % 3 == 0 else vector, random.choice([centre, centre, 5]), "", 0))
    odd = [(None, [1.0] * 13, 1), (1000, None, 1), (1001, [], 1), (1002, [None] + [1.0] * 12, 1), (1003, [0.0] * 13, 2),
           (1004, [math.nan] * 13, 1), (1005, [math.inf] + [0.0] * 12, 1), (1006, [0.5] * 13, None), (1007, [1.0, 2.0], 1),
           (1010, [3e30] + [0.5] * 12, 1), (1010, [3e30] + [0.5] * 12, 1), (1020, [-7e6] * 13, 0), (1030, [1.0, 1.0], 2)]
    return out + [(*row, "", 0) for row in odd]


def plain_hard_negatives(rows, positives, negatives):
    scored = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
              if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    most = 1 << 62
    for i in (i for i in scored if i % 10 == 0):
        vector, label = scored[i]
        order = sorted((-max(-most, min(most, sum(a * b for a, b in zip(vector, v, strict=True)))), j, other)
                       for j, (v, other) in scored.items() if j != i and len(v) == len(vector))
        for p, j in [(-s, j) for s, j, other in order if other == label][:positives]:
            hard = [(k, -s) for s, k, other in order if other != label and 30 * p <= -100 * s <= 90 * p]
            yield from ((i, j, rank, k, p, s) for rank, (k, s) in enumerate(hard[:negatives], 1))


@pytest.mark.parametrize("block", [None, 60])
def test_hard_negatives_equal_scoring_all_pairs(spark, rows, block):
    vectors = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4, block=block).collect()
    want = list(plain_hard_negatives(rows, 3, 4))
    assert len(want) > 200 and sorted(map(tuple, found)) == sorted(want)


def test_no_vectors_have_no_hard_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_segments_bound_the_score():
    random.seed(1)
    for size in (1, 2, 13, 64):
        a, b = (np.array([random.gauss(0.3, 1) for _ in range(size)]) for _ in range(2))
        at, spreads = 0, []
        for count in segment_counts(size):
            means, deviations = (slice(at + k * count, at + (k + 1) * count) for k in (0, 1))
            middle, spread = (summary(a)[part] @ summary(b)[part] for part in (means, deviations))
            assert abs(a @ b - middle) <= spread + 1e-9
            spreads.append(spread)
            at += 2 * count
        assert spreads == sorted(spreads, reverse=True)


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors_equal_a_plain_fit(spark, rows, weigh_copies):
    white, fit = whiten(spark.createDataFrame(rows[:400], VECTORS), 5, weigh_copies)
    x = np.array([row[1] for row in rows[:400]])
    fitted = x if weigh_copies else np.unique(x, axis=0)
    variances, components = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - fitted.mean(axis=0)) @ components[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
    got = white.orderBy("vec_id").collect()
    assert [r.vec_id for r in got] == list(range(400))
    np.testing.assert_allclose(np.abs([r.whitened for r in got]), np.abs(want), atol=1e-9)
    np.testing.assert_allclose(fit.explained, variances[::-1][:5] / variances.sum(), rtol=1e-9)
    assert fit.weight == len(fitted) and fit.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark, rows):
    white, fit = whiten(spark.createDataFrame([r for r in rows if r[0] != 1010], VECTORS))
    assert white.where("vec_id IN (1000, 1001, 1002, 1004, 1005, 1007, 1030)").count() == 0
    assert white.where("vec_id IS NULL OR vec_id IN (1003, 1006, 1020)").count() == 4
    equal, fit = whiten(spark.createDataFrame([(1, [2.0, 1.0], 0, "", 0)] * 2, VECTORS))
    assert [r.whitened for r in equal.collect()] == [[0.0, 0.0]] * 2 and fit.weight == 1
    none, fit = whiten(spark.createDataFrame([], VECTORS))
    assert none.count() == 0 and fit is None
