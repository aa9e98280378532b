"""Vectors packed as bytes of doubles, so that tasks read a batch of them as one matrix."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType


def pack(rows: DataFrame, functions: dict[str, Callable[[np.ndarray], np.ndarray]]) -> DataFrame:
    """``rows`` with one binary column per function in place of their last column, an ``array<double>``.

    A function takes the vector (doubles) and returns what is packed. Rows whose vector is null or empty, or holds
    null or non-finite entries, are left out; so are those for which a function's result isn't finite.
    """
    schema = StructType(rows.schema.fields[:-1])
    for name in functions:
        schema = schema.add(name, BinaryType())

    def run(batches):
        for batch in batches:
            chosen, packed = [], [[] for _ in functions]
            with np.errstate(over="ignore", invalid="ignore"):
                for place, vector in enumerate(batch.column(batch.num_columns - 1)):
                    if not vector.is_valid or not len(vector.values) or vector.values.null_count:
                        continue
                    values = vector.values.to_numpy(zero_copy_only=False)
                    results = [function(values) for function in functions.values()]
                    if np.isfinite(values).all() and all(np.isfinite(r).all() for r in results):
                        chosen.append(place)
                        for column, result in zip(packed, results, strict=True):
                            column.append((result + 0.0).tobytes())  # minus zero becomes zero
            kept = batch.take(pa.array(chosen, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns[:-1], *(pa.array(c, pa.binary()) for c in packed)],
                                             schema.names)

    return rows.mapInArrow(run, schema)


def matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed vectors of one length as the rows of a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist())).reshape(len(packed), -1)
