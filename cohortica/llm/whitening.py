"""Whitening of embeddings: uncorrelated components of variance one, fitted on distinct vectors.

Equal vectors are grouped first. The fit weighs each distinct vector by its copies or counts it once, so copied
documents needn't bend the components towards themselves; each distinct vector is whitened once and joined back to all
rows that hold it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.llm.tables import run_folder, written
from cohortica.llm.vectors import matrix, pack


@dataclass(frozen=True)
class Whitening:
    """A fit: ``weight`` of all vectors, their weighted ``sums``, and the components with their variances.

    ``components`` has a unit eigenvector in each column, by falling variance; the entry of largest size is positive.
    ``explained`` is each component's share of the total variance. ``identity_error`` is the largest difference of an
    entry of the whitened vectors' covariance from the identity, measured on the vectors of the fit.
    """

    weight: float
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whitened rows; components without variance are zero."""
        scales = np.sqrt(self.variances)
        projected = (vectors - self.sums / self.weight) @ self.components
        return np.divide(projected, scales, out=np.zeros_like(projected), where=scales > 0)


def added_up(distinct: DataFrame, function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function(vectors, weights)``, an array of fixed size, over all batches of distinct vectors.

    Tasks add up their own batches, so that the shuffle and the driver see one array per task and one in all.
    """

    def run(batches):
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(matrix(batch.column(0)), batch.column(1).to_numpy())
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    parts = distinct.select("packed", F.col("weight").cast("double")).mapInArrow(run, "at long, value double")
    return np.array([r.value for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()])


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The components of distinct vectors (``packed``, ``weight``); None if there are none."""
    moments = added_up(distinct, lambda x, w: np.r_[w.sum(), w @ x])
    if not len(moments):
        return None
    weight, sums = moments[0], moments[1:]
    mean, size = sums / weight, len(sums)

    def centred(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        x = x - mean
        return (x * w[:, None]).T @ x

    covariance = added_up(distinct, centred).reshape(size, size) / weight
    variances, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
    total = np.trace(covariance)
    variances = np.where(variances > size * np.finfo(float).eps * total, variances, 0.0)
    explained = variances / total if total > 0 else variances
    fitted = Whitening(weight, sums, vectors, variances, explained)

    def products(x: np.ndarray, w: np.ndarray) -> np.ndarray:
        white = np.c_[fitted.apply(x), np.ones(len(x))]
        return (white * w[:, None]).T @ white

    checked = added_up(distinct, products).reshape(len(variances) + 1, -1) / weight
    mean_white = checked[-1, :-1]
    error = np.abs(checked[:-1, :-1] - np.outer(mean_white, mean_white) - np.eye(len(variances))).max()
    return Whitening(weight, sums, vectors, variances, explained, float(error))


def whiten(vectors: DataFrame, components: int = 16, weigh_copies: bool = False) -> tuple[DataFrame, Whitening | None]:
    """``vec_id``, ``vector`` and ``whitened`` of each row of ``vectors`` (``vec_id``, ``embedding``), and the fit.

    ``whitened`` holds up to ``components`` values, by falling variance. With ``weigh_copies`` a vector counts as often
    as it occurs, otherwise once. Rows whose vector is null, empty or holds null or non-finite entries are left out,
    and so are those of another length than most vectors have (of two equally common lengths the greater counts).
    Rows with null or repeated ids are kept. Without any vector the result is empty and the fit None.
    """
    folder = run_folder(vectors.sparkSession, "whitening")
    rows = pack(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                               F.col("embedding").cast("array<double>").alias("vector")), {"packed": lambda v: v})
    rows = written(rows.withColumn("digest", F.sha2("packed", 256)), f"{folder}/rows")
    distinct = written(rows.groupBy("digest").agg(F.first("packed").alias("packed"), F.count("*").alias("copies")),
                       f"{folder}/distinct")
    size = F.length("packed")
    common = distinct.groupBy(size.alias("size")).agg(F.sum("copies").alias("n")).orderBy(
        F.desc("n"), F.desc("size")).first()
    distinct = distinct.where(size == (common["size"] if common else 0))
    fitted = fit(distinct.select("packed", (F.col("copies") if weigh_copies else F.lit(1)).alias("weight")), components)

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(x)), pa.array(list(fitted.apply(x)))],
                                                 ["digest", "vector", "whitened"])

    white = distinct.select("digest", "packed").mapInArrow(
        run, "digest string, vector array<double>, whitened array<double>")
    return rows.select("vec_id", "digest").join(white, "digest").select("vec_id", "vector", "whitened"), fitted
