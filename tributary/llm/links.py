"""Links between rows: spanning forests inside a task, connected components across the cluster, large groups in blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import kept

#: Tables of at most so many rows are broadcast.
BROADCAST_ROWS = 50_000


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 the smallest node that each one reaches over the links a[i] - b[i]."""
    root = np.arange(n)
    while True:
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            return root
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as a[i] - b[i]: each node but the smallest of its component, with that smallest."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = roots(len(nodes), index[:len(a)], index[len(a):])
    rest = root != np.arange(len(nodes))
    return nodes[rest], nodes[root[rest]]


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b): component is the smallest node it reaches.

    Each round points the larger neighbours of a node, then the smaller ones, to
    the smallest (large-star and small-star), until only stars are left. Rounds grow with the
    logarithm of the longest path. Minima are combined before rows move, and every
    round's links are written to the shared folder. Null and self links are ignored.
    """
    pairs = links.dropna(subset=["a", "b"]).select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    star = kept(pairs.filter("hi > lo").distinct(), "links")
    before = None
    while True:
        seen = star.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            return (star.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
                    .union(star.select(F.col("lo"), F.col("lo"))).distinct())
        before = seen
        both = star.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(star.select("lo", "hi"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        star = kept(small.select("hi", F.col("m").alias("lo"))
                    .union(small.filter("lo > m").select("lo", "m")).distinct(), "links")


def in_blocks(df: DataFrame, key: str, row: str | list[str], most: int, weight: str | None = None) -> DataFrame:
    """Deals the rows of groups of more than ``most`` rows to pairs of blocks, by a hash of what tells the rows apart.

    Adds the columns left, right, blocks and block, a row's own. Every two rows of a group meet in at least one
    (key, left, right), and none of these holds more than about 2 * ``most`` rows, however
    large the group. Two rows of one block meet in each of its pairs. A group within the bound stays whole, as (key, 0, 0).
    With a column ``weight`` a row counts as so many. There are never more blocks than rows.
    """
    row = [row] if isinstance(row, str) else row
    rows = F.count("*")
    blocks = F.least(F.ceil((F.sum(weight) if weight else rows) / most), rows).cast("int")
    large = kept(df.groupBy(F.col(key).alias("large")).agg(blocks.alias("blocks")).filter("blocks > 1"), "large")
    n = large.count()
    if not n:
        return df.withColumns({c: F.lit(int(c == "blocks")) for c in ("left", "right", "blocks", "block")})
    dealt = df.join(F.broadcast(large) if n <= BROADCAST_ROWS else large, F.col(key) == F.col("large"), "left")
    own = F.pmod(F.xxhash64(*row), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own)
    pairs = F.when(F.col("blocks").isNull(), F.array(F.struct(F.lit(0).alias("left"), F.lit(0).alias("right")))).otherwise(
        F.transform(others, lambda other: F.struct(F.least(own, other).alias("left"), F.greatest(own, other).alias("right"))))
    return dealt.withColumn("pair", F.explode(pairs)).select(
        *df.columns, "pair.left", "pair.right", F.coalesce("blocks", F.lit(1)).alias("blocks"), F.coalesce(own, F.lit(0)).alias("block"))
