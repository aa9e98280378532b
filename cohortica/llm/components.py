"""Connected components of links between ids, in rounds of joins."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.llm.tables import written


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``links`` (columns ``a`` and ``b``).

    Each round hangs the larger neighbours of an id, and then its smaller ones, on the smallest of them, until every
    component is a star around its smallest id. The rounds needed grow with the logarithm of the longest chain. The
    neighbours of an id are never gathered: a round is a minimum per id joined back to the links. Every round is
    written to ``folder``, so no plan grows with the rounds. Links of an id with itself or with null are ignored.
    """
    links = written(_ordered(links), f"{folder}/links")
    before = size = _size(links)
    for number in itertools.count():
        if not size[0] or number and size == before:
            break
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = written(_ordered(larger), f"{folder}/larger-{number}")
        # Now a > b in every row: the smaller neighbours of an id, which all hang on the smallest of them.
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(_ordered(smaller.union(least.select("a", F.col("least").alias("b")))), f"{folder}/all-{number}")
        before, size = size, _size(links)
    star = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return star.union(star.select(F.col("component").alias("id"), "component").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _size(links: DataFrame) -> tuple[int, int]:
    """Rows and a checksum, to tell whether a round changed anything."""
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).head()
    return row[0], row[1] or 0
