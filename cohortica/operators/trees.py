"""Trees of any depth, given as a table of nodes and their parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.session import ensure_checkpoint_dir


def ancestors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """``node``, ``ancestor`` and ``steps`` (the fewest) for every node and each node above it.

    Each round joins the pairs found so far with themselves, so paths double in length and the rounds grow with the
    logarithm of the depth; it stops when no pair is new. A node of a loop is its own ancestor. A parent that isn't a
    node ends the climb. Rounds are checkpointed, so that no plan grows with the depth.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    known = nodes.select(F.col(node).alias("ancestor")).distinct()
    pairs = nodes.where(F.col(node).isNotNull()).select(
        F.col(node).alias("node"), F.col(parent).alias("ancestor"), F.lit(1).alias("steps")).join(
        known, "ancestor", "left_semi").select("node", "ancestor", "steps").distinct().checkpoint()
    before, now = -1, pairs.count()
    while before != now:
        further = pairs.alias("a").join(pairs.alias("b"), F.col("a.ancestor") == F.col("b.node")).select(
            "a.node", "b.ancestor", (F.col("a.steps") + F.col("b.steps")).alias("steps"))
        pairs = pairs.union(further).groupBy("node", "ancestor").agg(F.min("steps").alias("steps")).checkpoint()
        before, now = now, pairs.count()
    return pairs
