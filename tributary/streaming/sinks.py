"""Idempotent micro-batch sinks and helpers to run streams to completion.

``foreachBatch`` may run a batch again after a failure. Sinks here write a
batch's rows into partitions named by the batch id (or by a data key) with
dynamic partition overwrite, so a repeated batch replaces its own files
instead of adding rows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.sources import paths


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str, fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def run_available(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query and re-raises its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def stop_after_batch(query: StreamingQuery) -> None:
    """Stops a continuously running query once it has finished a micro-batch, or found nothing to read."""
    while query.lastProgress is None and not query.awaitTermination(0.2):
        pass  # awaitTermination raises the query's own failure
    query.stop()


def start(stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
          trigger: dict | None = None, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Starts ``stream`` into ``on_batch``; the trigger defaults to everything available now."""
    writer = (stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


class BatchPartitionSink:
    """Writes ``transform(batch)`` under ``batch_id=<n>``; a re-run batch replaces itself."""

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] = lambda df: df):
        self.path = path
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(self.transform(batch).withColumn("batch_id", F.lit(batch_id)), self.path, "batch_id")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All batches' rows with their ``batch_id``."""
        if not paths.exists(spark, self.path):
            return spark.createDataFrame([], schema + ", batch_id int")
        return spark.read.parquet(self.path)


class SnapshotSink:
    """Replaces the whole table with each batch (for complete-mode results)."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def preview(df: DataFrame, rows: int = 20, truncate: bool = False, trigger: dict | None = None):
    """Prints a batch frame, or starts a console sink for a streaming one and returns the query."""
    if not df.isStreaming:
        df.show(rows, truncate=truncate)
        return None
    return (df.writeStream.format("console").option("numRows", rows).option("truncate", truncate)
            .outputMode("append").trigger(**(trigger or {"processingTime": "5 seconds"})).start())
