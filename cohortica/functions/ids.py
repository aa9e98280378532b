"""User-id normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_id(col: str | Column = "user_id") -> Column:
    """Trim surrounding white space; an empty id becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.trim(c, F.lit(" \t\n\r\x0b\x0c")), F.lit(""))
