"""Streaming word counts over a line stream.

* :func:`running_word_count` keeps cumulative counts in Spark's state store
  and emits the complete result after each micro-batch.
* :func:`windowed_counts` counts event-time windows. Every line counts
  however late it comes: each micro-batch writes its own partial
  (window, word) counts under its batch id and readers add them up, so no
  state is held and nothing is dropped as late.
* :func:`micro_batch_word_count` counts each micro-batch alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import text as X
from tributary.streaming.sinks import BatchPartitionSink, SnapshotSink, run_available, start

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, word string, count bigint"


def running_word_count(lines: DataFrame, home: str, column: str = "line", mode: str = "space",
                       trigger: dict | None = None) -> SnapshotSink:
    """Runs the cumulative count; the sink holds the latest complete result."""
    sink = SnapshotSink(f"{home}/counts")
    counts = X.word_count(lines, column, mode)
    run_available(start(counts, sink, f"{home}/checkpoint", trigger, output_mode="complete"))
    return sink


def windowed_counts(lines: DataFrame, home: str, time_column: str, size: str, slide: str | None = None,
                    column: str = "line", mode: str = "space_nonempty",
                    trigger: dict | None = None) -> DataFrame:
    """Runs a windowed count over ``lines`` and returns the merged result table."""
    spark = lines.sparkSession
    sink = BatchPartitionSink(f"{home}/partials",
                              lambda batch: X.windowed_word_count(batch, time_column, size, slide, column, mode))
    run_available(start(lines, sink, f"{home}/checkpoint", trigger))
    return merge_partials(spark, sink)


def merge_partials(spark: SparkSession, sink: BatchPartitionSink) -> DataFrame:
    """Adds up the per-batch partial counts of each (window, word)."""
    return (sink.read(spark, WINDOW_SCHEMA)
            .groupBy("window_start", "window_end", "word")
            .agg(F.sum("count").cast("long").alias("count")))


def micro_batch_word_count(lines: DataFrame, home: str, column: str = "line", mode: str = "space",
                           trigger: dict | None = None) -> DataFrame:
    """``(batch_id, word, count)``: each micro-batch counted without state."""
    sink = BatchPartitionSink(f"{home}/batches", lambda batch: X.word_count(batch, column, mode))
    run_available(start(lines, sink, f"{home}/checkpoint", trigger or {"availableNow": True}))
    return sink.read(lines.sparkSession, "word string, count bigint").select("batch_id", "word", "count")
