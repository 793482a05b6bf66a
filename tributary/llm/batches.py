"""Arrow batches inside tasks: running functions on them, text as byte buffers, whole groups of sorted rows.

The operators of this package partition and shuffle with Spark and do their
per-row work on Arrow batches with numpy. Batches are worked through in
slices of a few megabytes, so a task's memory doesn't grow with its partition.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.session import scratch_path

PACKAGE_PARENT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

#: Text bytes that a task works on at once.
SLICE_BYTES = 3_000_000

#: Spark's setting that removes a query's shuffle files when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with workers that find this package where the calling process has it."""
    environment = df.sparkSession.sparkContext.environment
    environment.setdefault("PYTHONPATH", PACKAGE_PARENT)
    return df.mapInArrow(function, schema)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: its work is done once and survives lost executors.

    The shuffle files of that work go as soon as the table is written, and don't wait until memory is cleaned.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(df: DataFrame, key: str, text: str) -> DataFrame:
    """Just the key and the text (null: empty), under fixed names whatever else ``df`` holds."""
    return df.select(df[key].cast("long").alias("doc_id"), F.coalesce(df[text], F.lit("")).alias("text"))


def plain(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array without chunks."""
    return pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and where each row starts and the last ends."""
    column = plain(column).cast(pa.large_binary())
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def row_slices(lengths: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes each; a longer row stands alone."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never end inside a group, from batches sorted by ``keys`` (columns of integers).

    A group's parts are held until the next group begins and joined once, so the time is linear however large it is.
    """
    parts: list[pa.RecordBatch] = []
    group: list[int] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch[key].to_numpy() for key in keys]
        last = [int(v[-1]) for v in values]
        before = np.flatnonzero(np.any([v != v[-1] for v in values], axis=0))
        begin = int(before[-1]) + 1 if len(before) else 0  # of the batch's last group
        if begin or (parts and last != group):
            yield pa.Table.from_batches([*parts, batch.slice(0, begin)])
            parts = []
        parts.append(batch.slice(begin))
        group = last
    if parts:
        yield pa.Table.from_batches(parts)
