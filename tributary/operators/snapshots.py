"""What has changed between two states of a table, and bringing a copy up to date with just that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """The key, ``change`` ('insert', 'update' or 'delete') and the new values of every row that differs.

    Both have the same columns. Rows with equal keys are copies; a null in a key is a value like any other, and two
    nulls are equal. Both states meet in one aggregation, so copies go before the shuffle.
    """
    others = [c for c in new.columns if c not in key]
    row = F.struct(*others)
    both = (old.select(*key, row.alias("before"), F.lit(None).cast(new.select(row).schema[0].dataType).alias("after"))
            .unionByName(new.select(*key, F.lit(None).cast(old.select(row).schema[0].dataType).alias("before"), row.alias("after"))))
    met = both.groupBy(*key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = (F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete")
              .when(~F.col("before").eqNullSafe(F.col("after")), "update"))
    return met.withColumn("change", change).filter("change IS NOT NULL").select(*key, "change", *(F.col("after")[c].alias(c) for c in others))


def apply_changes(rows: DataFrame, changed: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with the changes made. Making them again changes nothing."""
    others = [c for c in rows.columns if c not in key]
    latest = F.struct("change", *others)
    merged = (rows.select(*key, F.lit(0).alias("turn"), F.struct(F.lit("keep").alias("change"), *others).alias("row"))
              .unionByName(changed.select(*key, F.lit(1).alias("turn"), latest.alias("row")))
              .groupBy(*key).agg(F.max_by("row", F.struct("turn", "row")).alias("row")))
    return merged.filter("row.change <> 'delete'").select(*key, *(F.col("row")[c].alias(c) for c in others)).select(*rows.columns)
