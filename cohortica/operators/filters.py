"""Row filters shared by the analyses: which order lines, activity rows and calls count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortica.functions.ids import clean_id
from cohortica.functions.labels import channel_of


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id; repeated line ids are exact copies, so this is exact de-duplication.

    The caller prunes columns (keeping ``line_id``) and filters first. Because
    copies agree in every column, a distinct over the projected row equals a
    distinct over ``line_id``; it runs as a hash aggregate with map-side
    combining instead of a sort-based ``first()`` per column.
    """
    return lines.distinct()


def valid_lines(lines: DataFrame, min_price: float | None = 39.0, channel_filter: bool = True) -> DataFrame:
    """Valid business lines: a user, not a test user, list price floor, app or sales attribution.

    Adds ``uid`` (trimmed user id) and ``channel``. There is no status filter.
    """
    df = lines.withColumn("uid", clean_id("user_id")).where(F.col("uid").isNotNull() & (F.col("is_test_user") == 0))
    if min_price is not None:
        df = df.where(F.col("list_price") >= F.lit(min_price))
    df = df.withColumn("channel", channel_of("channel_attr"))
    if channel_filter:
        df = df.where(F.col("channel").isNotNull())
    return df


def active_rows(activity: DataFrame) -> DataFrame:
    """Activity rows with a trimmed non-empty ``uid`` and a ``channel`` (null when unattributed)."""
    return (
        activity.withColumn("uid", clean_id("user_id"))
        .where(F.col("uid").isNotNull())
        .withColumn("channel", channel_of("channel_attr"))
    )
