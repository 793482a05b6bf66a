"""Total orders, positions and top-k without funnelling rows through one task.

``with_position`` numbers rows 1..n in a total order. A global
``row_number() OVER (ORDER BY ...)`` would move every row into one
partition; instead rows are range-partitioned and sorted in parallel, each
row takes its index inside its partition, and a tiny table of per-partition
row counts (one row per partition, so its size is bounded by the partition
count and safe to broadcast) turns local indexes into global positions.
The sorted rows are checkpointed once, so the count and the numbering read
identical partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  num_partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1-based place of each row in ``order`` (a total order)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    indexed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    pid = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = indexed.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (indexed.withColumn("_pid", pid)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
            .drop("_pid", "_offset", "_mid"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a two-phase take-ordered (k rows per
    partition, then k overall), so only k rows per task reach the final one.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
