"""Keyed and append-only tables kept as Parquet folders.

``upsert`` replaces rows by key, partition by partition: the rows of the
partitions that the update touches are merged with it and those partitions
alone are rewritten, so an upsert costs the size of what it touches, and
re-running it, or splitting its input into successive batches, leaves the
same table. ``append_with_ids`` adds rows with ids unique in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources import paths


def upsert(spark: SparkSession, path: str, updates: DataFrame, key: list[str], order: list[str],
           partition_by: str, partition_expr: Column, lookup: str | None = None) -> DataFrame:
    """Merges ``updates`` into the table at ``path`` (created when absent).

    For each key the row with the greatest ``order`` values survives, whether
    it is stored or new. The table is partitioned by ``partition_by``
    (computed as ``partition_expr``); only touched partitions are rewritten,
    a large one by several tasks. Files are sorted by the column ``lookup``
    and have a Bloom filter of it, if one is named.
    """
    incoming = updates.withColumn(partition_by, partition_expr)
    if paths.exists(spark, path):
        touched = [row[0] for row in incoming.select(partition_by).distinct().collect()]
        stored = spark.read.parquet(path).filter(F.col(partition_by).isin(touched))
        incoming = stored.unionByName(incoming.select(*stored.columns))
    others = [c for c in incoming.columns if c not in key]
    merged = (incoming.groupBy(*key)
              .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
              .select(*key, "_row.*")
              .checkpoint())
    dealt = merged.hint("rebalance", partition_by)
    if lookup:
        dealt = dealt.sortWithinPartitions(partition_by, lookup)
    (dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**({f"parquet.bloom.filter.enabled#{lookup}": "true"} if lookup else {}))
     .partitionBy(partition_by).parquet(path))
    return spark.read.parquet(path)


def append_with_ids(spark: SparkSession, path: str, rows: DataFrame, id_column: str = "id") -> DataFrame:
    """Appends ``rows`` to the table at ``path`` (created when absent) with fresh unique ids.

    Ids continue above the table's current maximum; within one append they
    come from ``monotonically_increasing_id`` (unique, not dense), so no
    task has to number rows globally.
    """
    base = 0
    if paths.exists(spark, path):
        top = spark.read.parquet(path).agg(F.max(id_column)).first()[0]
        base = 0 if top is None else top + 1
    numbered = rows.select((F.monotonically_increasing_id() + F.lit(base)).alias(id_column), *rows.columns)
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)
