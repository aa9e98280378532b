"""Helpers of the training-data operators: input columns, written intermediate tables, Arrow batches."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortica.session import ensure_checkpoint_dir

# Code points with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder of this run on the shared storage named by ``spark.checkpoint.dir``."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that lost executors cost no recomputation of earlier steps."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_and_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only the two columns an operator reads, so that no other column can clash with its results."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))


def slices(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text (their second column) each."""
    for batch in batches:
        start = total = 0
        lengths = pa.compute.binary_length(batch.column(1)).to_pylist()
        for end, length in enumerate(lengths, 1):
            total += length
            if total >= size:
                yield batch.slice(start, end - start)
                start, total = end, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def cut(text: str, boundary: re.Pattern, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters that end where ``boundary`` matches."""
    start = 0
    while len(text) - start > size and (found := boundary.search(text, start + size)):
        yield text[start:found.start()]
        start = found.start()
    yield text[start:] if start else text


def map_texts(docs: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``function`` over Arrow batches of (doc_id, text, ...), one partition at a time."""
    return docs.mapInArrow(function, schema)
