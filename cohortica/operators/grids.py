"""Fixed label domains (grids) that results are densified against.

A grid is the product of a few short label lists (periods, channels, layers,
stages); it is tiny and of known size, so it is safe to broadcast.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def literal_grid(spark: SparkSession, **domains) -> DataFrame:
    """Every combination of the given label lists, as a string-typed DataFrame."""
    names = list(domains)
    cells = list(itertools.product(*[list(v) for v in domains.values()]))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.createDataFrame(cells, schema)
