"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of an at-most-one-row aggregate to every row of ``df``.

    The row travels as one scalar subquery (a struct of its columns), which
    Spark evaluates once and inlines as a value: no join, no shuffle of
    ``df``. An empty ``one_row`` gives nulls; more than one row is an error.
    """
    cols = one_row.columns
    packed = one_row.select(F.struct(*cols).alias("_one")).scalar()
    out = df.withColumn("_one", packed)
    return out.select(*df.columns, *[F.col(f"_one.`{c}`").alias(c) for c in cols])
