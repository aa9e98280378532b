"""Reading the raw tables of one data folder.

Each table is a Parquet dataset ``<root>/<name>.parquet`` (a file or a folder
of files). Reads are lazy: selecting columns and filtering afterwards reaches
the scan as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.schemas import DECLARED, check_schema


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if check and name in DECLARED:
        check_schema(df, name)
    return df


def files_version(spark: SparkSession, root: str, names: list[str]) -> str:
    """A text that changes when a file of the named tables is added, replaced or removed; no file is opened."""
    files = spark.read.format("binaryFile").options(recursiveFileLookup=True).load(
        [f"{root.rstrip('/')}/{name}.parquet" for name in names])
    found = files.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, modificationTime, length))")).first()
    return f"{found[0]}-{found[1]}"


class Tables:
    """Lazy access to the raw tables under one root, e.g. ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root", "check"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.check)
        return self._cache[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy that serves ``df`` for ``name`` (for example a slice written for one run).

        ``df`` may lack columns that its readers do not use. The table it replaces stays reachable through
        :meth:`full`.
        """
        if self.check and name in DECLARED:
            check_schema(df, name, [c for c in DECLARED[name].fieldNames() if c in df.columns])
        out = Tables(self.spark, self.root, self.check)
        out._cache = dict(self._cache)
        out._full = {**getattr(self, "_full", {}), name: getattr(self, "_full", {}).get(name, self[name])}
        out._cache[name] = df
        return out

    def full(self, name: str) -> DataFrame:
        """The whole table, even where a slice replaced it (for reads that need all of its history)."""
        full = getattr(self, "_full", {})
        return full[name] if name in full else self[name]


def read_warehouse(spark: SparkSession, url: str, table: str, split_col: str, lower: int, upper: int,
                   partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a SQL warehouse table over JDBC as ``partitions`` parallel range reads on ``split_col``.

    Each task fetches one range of the split column, so no single connection
    or task pulls the whole table. Column pruning and simple filters applied
    afterwards are pushed into the warehouse query.
    """
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
