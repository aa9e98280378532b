"""Choosing the labelled documents that a classifier is fitted on, and fitting it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortica.llm.tables import id_and_text


def fold(parts: int) -> Column:
    """The part (0 to ``parts - 1``) a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents that are ``usable``.

    The documents are those whose ids have the lowest hashes, so the choice is random but the same in every run. Rows
    without a label are left out, and of an id with several labels one is taken. The ids are few enough to be sent
    to every task.
    """
    rows = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    rows = rows.where("doc_id IS NOT NULL AND label IS NOT NULL").where(usable).groupBy("doc_id").agg(
        F.max("label").alias("label"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def ascend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step size of its own for every weight (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x
