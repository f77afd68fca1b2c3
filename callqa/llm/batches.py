"""Helpers for operators that work on Arrow batches of texts with numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

SLICE_BYTES = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, rows: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches into slices of at most ``rows`` rows and ``limit`` bytes of text (one row at least), with the texts as UTF-8.

    A null text counts as an empty one.  Slicing bounds the memory of a task by
    its longest text rather than by the number of rows in a batch.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.binary()), b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + limit, side="right"))))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """The rows of sorted batches, those with one key together; one group at a time is in Python's memory."""
    last, rows = None, []
    for batch in batches:
        keys = batch.column(key).to_pylist()
        for at, value in enumerate(keys):
            if rows and value != last:
                yield rows
                rows = []
            last = value
            rows += batch.slice(at, 1).to_pylist()
    if rows:
        yield rows


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``pool[start : start + length]``."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return pool[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Start offsets of consecutive runs, and the end of the last."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Binary array whose values are the runs of ``data`` between consecutive ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data, np.uint8))])


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column."""
    while name in df.columns:
        name += "_"
    return name


def joined_by_id(df: DataFrame, found: DataFrame, id: str) -> DataFrame:
    """``df`` with the last column of ``found``, which has one row for each of its ids; other columns keep their names and order."""
    added = found.columns[-1]
    own = df.select(F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("own"), F.col(f"`{id}`").alias("key"))
    both = own.join(found.select(F.col(id).alias("key"), added), "key", "left")
    return both.select(*(F.col("own").getField(c).alias(c) for c in df.columns), added)


def with_fields(df: DataFrame, **fields: DataType) -> StructType:
    """The schema of ``df`` with ``fields`` added at the end; equal names are replaced."""
    kept = [f for f in df.schema.fields if f.name not in fields]
    return StructType([*kept, *(StructField(name, kind) for name, kind in fields.items())])


def with_columns(batch: pa.RecordBatch, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """``batch`` with ``columns`` added at the end; equal names are replaced."""
    kept = [name for name in batch.schema.names if name not in columns]
    arrays = [batch.column(name) for name in kept] + [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, [*kept, *columns])
