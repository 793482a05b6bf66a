"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine bound is a distance bound. Pivots part the vectors of a label into cells, each vector at home
in that of its nearest pivot. By the triangle inequality a vector can only be near members of another cell if that
pivot is at most twice the bound farther away than its own, and only there is it a guest. Each cell is then joined on its own.
Where vectors lie about equally far from all pivots, nearly all would be guests everywhere: such a label stays one cell,
and its vectors are compared block by block, each two of them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import kept, map_batches, plain, whole_groups
from tributary.llm.links import components, forest, in_blocks

#: Vectors that a cell should hold, and the pivots of all labels together.
CELL_VECTORS, MOST_PIVOTS = 4_000, 4_096
#: Vectors of a cell that are compared in one task; more are dealt in blocks.
BLOCK_VECTORS = 8_000


def unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    flat = plain(vectors).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def worthwhile(pivots: np.ndarray, reach: float) -> bool:
    """Whether cells around these pivots save comparisons, judged by the cells that each pivot would visit among the others.

    Vectors that go to g of k cells each cost g * g / k times the comparisons of a single cell.
    """
    if len(pivots) < 3:
        return False
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    np.fill_diagonal(apart, np.inf)
    visited = (apart <= apart.min(axis=1, keepdims=True) + 2 * reach).sum(axis=1).mean()
    return bool(visited ** 2 < len(pivots))


def _pivots(heads: DataFrame, reach: float) -> dict[int, np.ndarray]:
    """Some vectors of each space that has more than one cell holds and gains by cells; at most twice MOST_PIVOTS in all."""
    total = heads.count()
    cell = max(CELL_VECTORS, total // MOST_PIVOTS)
    large = heads.groupBy("space").count().filter(F.col("count") > cell)
    chance = F.pmod(F.xxhash64("head", F.lit("pivot")), F.lit(1_000_000)) < F.lit(1_000_000 / cell)
    rows = heads.filter(chance).join(large, "space", "left_semi").select("space", "head", "vector").limit(2 * MOST_PIVOTS).toArrow()
    space = rows["space"].to_numpy()
    found = {int(s): unit(rows.filter(pa.array(space == s))["vector"]) for s in np.unique(space)}
    return {s: pivots for s, pivots in found.items() if worthwhile(pivots, reach)}


def near_vectors(vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Links vectors of equal label and length whose cosine is at least ``least``.

    A null label, and vectors that are null, empty, zero or hold a null or a number that isn't finite, link with nothing. Returns vec_id,
    n_links (other vectors linked directly, copies included), component_id (the smallest id reached over links)
    and kept (whether that is the vector's own), a row per vector. Keys are unique and not null.
    """
    rows = vectors.select(vectors[key].cast("long").alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"), vectors[label].alias("label"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))
    copies = [F.when(usable, F.xxhash64("label", "vector", F.lit(seed))).alias(f"same{seed}") for seed in (1, 2)]
    rows = rows.select("vec_id", "vector", F.xxhash64("label", F.size("vector")).alias("space"), *copies)
    # copies are one class, which its smallest id stands for
    classes = kept(rows.dropna(subset=["same1"]).groupBy("same1", "same2")
                   .agg(F.min("vec_id").alias("head"), F.count("*").alias("copies")), "vector-classes")
    heads = kept(rows.join(classes.withColumnRenamed("head", "vec_id").select("vec_id", "copies"), "vec_id")
                 .select(F.col("vec_id").alias("head"), "copies", "space", "vector"), "vectors")
    reach = (2 - 2 * least) ** 0.5 + 1e-9
    pivots = vectors.sparkSession.sparkContext.broadcast(_pivots(heads, reach))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space = batch["space"].to_numpy()
            for one in np.unique(space):
                rows = batch.filter(pa.array(space == one))
                near = np.ones((rows.num_rows, 1), bool)
                home = np.zeros(rows.num_rows, np.int64)
                if int(one) in pivots.value:
                    cosines = unit(rows["vector"]) @ pivots.value[int(one)].T
                    apart = np.sqrt(np.maximum(2 - 2 * cosines, 0))
                    home = apart.argmin(axis=1)
                    near = apart <= apart.min(axis=1, keepdims=True) + 2 * reach
                row, cell = np.nonzero(near)
                placed = rows.take(pa.array(row)).append_column("number", pa.array(cell))
                yield placed.append_column("home", pa.array(home[row] == cell))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell", "left", "right"]):
            keys = [table[c].to_numpy() for c in ("cell", "left", "right")]
            starts = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])).tolist()
            for start, stop in zip(starts, [*starts[1:], table.num_rows], strict=True):
                yield _linked(table.slice(start, stop - start), least)

    placed = map_batches(heads, assign, "head long, copies long, space long, vector array<double>, number long, home boolean")
    placed = placed.select(F.xxhash64("space", "number").alias("cell"), "head", "copies", "vector", "home")
    dealt = in_blocks(placed, "cell", "head", BLOCK_VECTORS).repartition("cell", "left", "right")
    links = kept(map_batches(dealt.sortWithinPartitions("cell", "left", "right"), join, "a long, b long, n long"), "vector-links")

    joined = components(links.select("a", "b")).withColumnRenamed("node", "head")
    counts = links.groupBy(F.col("a").alias("head")).agg(F.sum("n").alias("others"))
    found = classes.join(joined, "head", "left").join(counts, "head", "left").select(
        "same1", "same2", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n"), F.coalesce("component", "head").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id", "same1", "same2").join(found, ["same1", "same2"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def _linked(rows: pa.Table, least: float) -> pa.RecordBatch:
    """(a, b, n): links that join what is near in a cell, and how many vectors are near each one that is at home there."""
    points, copies, head = unit(rows["vector"]), rows["copies"].to_numpy(), rows["head"].to_numpy()
    home, block = rows["home"].to_numpy(), rows["block"].to_numpy()
    blocks, left, right = (rows[c][0].as_py() for c in ("blocks", "left", "right"))
    n, a, b = np.zeros(len(head), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    # rows of one block meet in several pairs of blocks and are compared in that with the next block
    inside = [x for x in {left, right} if blocks == 1 or {left, right} == {x, (x + 1) % blocks}]
    rows_of = {x: np.flatnonzero(block == x) for x in (left, right)}
    for one, other in [(x, x) for x in inside] + [(left, right)] * (left != right):
        others = rows_of[other]
        for start in range(0, len(rows_of[one]), 512):
            some = rows_of[one][start:start + 512]
            first, second = np.nonzero(points[some] @ points[others].T >= least)
            first, second = some[first], others[second]
            first, second = first[first != second], second[first != second]
            n += np.bincount(first, copies[second], len(n)).astype(np.int64)
            if one != other:
                n += np.bincount(second, copies[first], len(n)).astype(np.int64)
            first, second = forest(first, second)
            a.append(first)
            b.append(second)
    n[~home] = 0
    node, root = forest(np.concatenate(a), np.concatenate(b))
    to = np.arange(len(head))
    to[node] = root
    rest = (n > 0) | (to != np.arange(len(head)))
    return pa.RecordBatch.from_arrays([pa.array(head[rest]), pa.array(head[to[rest]]), pa.array(n[rest])], ["a", "b", "n"])
