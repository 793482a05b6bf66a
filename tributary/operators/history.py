"""Values as they were: rows joined with what was in force at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions import ticks


def as_of(rows: DataFrame, values: DataFrame, key: str, at: str, value: str, width: int) -> DataFrame:
    """``rows`` with ``value`` and ``value_at``: the latest of ``values`` with the same key at or before their time.

    Both have the columns ``key`` and ``at`` (a whole number); of values at the same time the greatest counts. Both new columns are
    null if there is none yet; rows without a key are left out. Time is cut into slices of ``width``. Each slice of a key is put in order on its own and
    only its last value is carried on, so a key with much of the data is spread over many tasks.
    """
    columns = [c for c in rows.columns if c not in (key, at)]
    held = F.struct(F.col(at).alias("at"), F.col(value).alias("value"))
    changes = values.groupBy(key, at).agg(F.max(value).alias(value)).select(
        key, at, held.alias("held"), F.lit(None).cast(rows.select(F.struct(*columns)).schema[0].dataType).alias("row"))
    sliced = (rows.select(key, at, F.lit(None).cast(changes.schema["held"].dataType).alias("held"), F.struct(*columns).alias("row"))
              .unionByName(changes).withColumn("slice", ticks.floor_div(F.col(at), width)))

    # the greatest pair of time and value so far is the latest one
    so_far = Window.partitionBy(key, "slice").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = sliced.withColumn("held", F.max("held").over(so_far)).filter("row IS NOT NULL")
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(key, "slice").agg(F.max("held").alias("last")).withColumn("last", F.max("last").over(earlier))
    latest = F.coalesce("held", "last")
    return (seen.join(slices, [key, "slice"])
            .select(key, at, "row.*", latest["value"].alias(value), latest["at"].alias(f"{value}_at")))
