"""Joins, counts, previews and unions over relational tables.

Join strategies are explicit where the job asks for one:

* :func:`lookup_join` broadcasts the dimension only after checking its row
  count against a bound, and falls back to a shuffle join beyond it;
* :func:`dedup_join` is a shuffle (hash) join after collapsing repeated
  (key, id) rows;
* :func:`merge_join` is a sort-merge join.

Repeated dimension keys are resolved before joining (the greatest value by
code point wins), so a fact row never multiplies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import top_k

BROADCAST_ROW_LIMIT = 1_000_000


def resolve_dimension(dim: DataFrame, on: str, value: str) -> DataFrame:
    """One row per key: the greatest value by code point."""
    return dim.groupBy(on).agg(F.max(value).alias(value))


def lookup_join(fact: DataFrame, dim: DataFrame, on: str, value: str, default: str = "Not Found",
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every fact row with the dimension value of its key, ``default`` when unmatched.

    The dimension is broadcast (a map-side join: no shuffle of the fact
    table) only if it has at most ``max_broadcast_rows`` keys.
    """
    resolved = resolve_dimension(dim, on, value)
    small = resolved.count() <= max_broadcast_rows
    right = F.broadcast(resolved) if small else resolved
    joined = fact.join(right, on, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def dedup_join(fact: DataFrame, dim: DataFrame, on: str, id_column: str, columns: list[str], value: str,
               default: str = "") -> DataFrame:
    """One row per distinct (key, id) of the fact table with the dimension value, by shuffle join.

    Rows sharing (key, id) are alike, so any of them stands for the group; a
    null key is one group and gets ``default``.
    """
    facts = fact.groupBy(on, id_column).agg(*(F.max(c).alias(c) for c in columns))
    resolved = resolve_dimension(dim, on, value).hint("shuffle_hash")
    joined = facts.join(resolved, on, "left")
    return joined.withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def merge_join(fact: DataFrame, dim: DataFrame, on: str) -> DataFrame:
    """Inner equi-join planned as a sort-merge join; repeats on both sides multiply."""
    return fact.join(dim.hint("merge"), on, "inner")


def count_by(df: DataFrame, *keys: str, name: str = "count", counted: str | None = None) -> DataFrame:
    """Rows per key (or non-null ``counted`` values per key); a null key is its own group."""
    agg = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    return df.groupBy(*keys).agg(agg.alias(name))


def top_groups(df: DataFrame, key: str, k: int = 10, name: str = "count") -> DataFrame:
    """The ``k`` most common non-null values of ``key``, ties by value ascending."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.col(key)).alias(name))
    return top_k(counts, [F.col(name).desc(), F.col(key).asc()], k).select("rank", key, name)


def first_rows(df: DataFrame, n: int, order: list[Column], name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a two-phase ordered limit)."""
    return top_k(df, order, n, name=name)


def count_by_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, label: str,
                       counted: str, name: str) -> DataFrame:
    """Counts of ``counted`` per dimension label over an inner join; empty labels are absent."""
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], "inner")
    return joined.groupBy(dim[label]).agg(F.count(fact[counted]).alias(name))
