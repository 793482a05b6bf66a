"""Near-duplicate texts by MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of half keys are computed for each text. Every pair of a half key from the first and one from
the second is a table key, so 2 * 10 * 3 minhashes serve 100 tables instead of 600. Rows are dealt by the first half;
inside the bucket the second half completes the table keys, and the tables are never written out.

Texts that share a key are gathered in families. Within a family the full sets are
intersected, and texts are linked if they are alike enough. Only links that join components leave a task,
so a group of n copies gives n - 1 rows, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import kept, map_batches, ragged, row_slices, texts_of, utf8, whole_groups
from tributary.llm.hashes import mix, shingle_sets, word_hashes
from tributary.llm.links import components, forest, in_blocks, roots

#: Half keys in each collection and minhashes in each half key. Texts that are 85 % alike share one of the 100 table
#: keys with a probability of 99.98 %, texts that are 90 % alike with 99.9996 %, those that are 80 % alike with 99.85 %.
HALVES, HASHES = 10, 3
#: Rows of a bucket and texts of a family that are compared in one task; larger ones are dealt in blocks.
BUCKET_ROWS, FAMILY_TEXTS = 4_096, 1_024
#: A text counts once more in its family for every so many bytes, so that long texts can't fill a task either.
TEXT_BYTES = 8_192
#: Pairs of rows that are compared at once.
PAIRS = 100_000

_SEEDS = mix(np.arange(1, 2 * HALVES * HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minhashes for each set, which must not be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((values ^ (seed >> np.uint64(7))) * seed, starts) for seed in _SEEDS], axis=1)


def text_sets(texts: pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    """The shingle sets of texts, a few megabytes of text at a time."""
    data, offsets = utf8(texts)
    for start, stop in row_slices(np.diff(offsets)):
        yield shingle_sets(*word_hashes(data, offsets[start:stop + 1]), size)


def _signatures(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the set, the first half keys, and a byte of every minhash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for sets in text_sets(batch["text"], size):
                full = [s for s in sets if len(s)]
                index = np.flatnonzero([len(s) > 0 for s in sets])
                digests, halves, sketches = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if full:
                    found = minhashes(full)
                    keys = np.zeros((len(full), HALVES), np.uint64)
                    for k in range(HASHES):
                        keys = mix(keys * np.uint64(31) + found[:, k:HALVES * HASHES:HASHES])
                    short = (mix(found) >> np.uint64(56)).astype(np.uint8)
                    for row, values, key, sketch in zip(index.tolist(), full, keys.view(np.int64), short, strict=True):
                        sums = (int(values.sum()), int(mix(values ^ np.uint64(len(values))).sum()))
                        digests[row] = b"".join(s.to_bytes(8, "little") for s in sums)
                        halves[row], sketches[row] = key, sketch.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(halves, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "digest", "halves", "sketch"])
                at += len(sets)

    return map_batches(docs, run, "doc_id long, n_shingles long, digest binary, halves array<long>, sketch binary")


def least_matches(share: float) -> int:
    """Minhashes that sets alike by ``share`` have in common, but for one pair in a million."""
    n = 2 * HALVES * HASHES
    return int(n * share - 5 * (n * share * (1 - share)) ** 0.5)


def table_links(bucket: np.ndarray, sketches: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows that share a table key and ``least`` minhashes, as many as join the same rows.

    A table key is the row's bucket with one of its second half keys. Neighbours under a key are compared first. Then only rows outside
    the key's largest component are compared with the others: any link that could still join two components has an end there.
    """
    second = sketches[:, HALVES * HASHES:].reshape(len(sketches), HALVES, HASHES)
    keys = bucket[:, None] * HALVES + np.arange(HALVES)
    for k in range(HASHES):
        keys = keys << 8 | second[:, :, k]
    order = np.argsort(keys, axis=None, kind="stable")
    new = np.concatenate([[True], np.diff(keys.ravel()[order]) != 0])
    row, table = order // HALVES, np.cumsum(new) - 1

    def linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hit = (sketches[a] == sketches[b]).sum(axis=1) >= least
        return a[hit], b[hit]

    later = np.flatnonzero(~new)
    found = [linked(row[some - 1], row[some]) for some in np.array_split(later, len(later) // PAIRS + 1)]
    root = roots(len(bucket), *(np.concatenate(x) for x in zip(*found, strict=True)))[row]

    order = np.lexsort((root, table))
    row, root = row[order], root[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(root) != 0) | (np.diff(table) != 0)]))
    sizes = np.diff(np.append(starts, len(row)))
    by_size = np.lexsort((sizes, table[starts]))
    largest = by_size[np.append(np.diff(table[starts]) != 0, True)]  # the last of each table's
    outside = np.ones(len(starts), bool)
    outside[largest] = False
    ends = np.cumsum(np.bincount(table))
    one = np.flatnonzero(np.repeat(outside, sizes))
    widths = np.diff(ends, prepend=0)[table[one]]
    for start, stop in row_slices(widths, PAIRS):
        some, width = one[start:stop], widths[start:stop]
        a, b = np.repeat(some, width), ragged(ends[table[some]] - width, width)
        apart = root[a] != root[b]
        found.append(linked(row[a[apart]], row[b[apart]]))
    return forest(*(np.concatenate(x) for x in zip(*found, strict=True)))


def _bucket_links(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Links rows that share a table key and enough minhashes."""
    for table in whole_groups(batches, ["bucket", "left", "right"]):
        keys = [table[c].to_numpy() for c in ("bucket", "left", "right")]
        bucket = np.cumsum(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])) - 1
        several = np.flatnonzero(np.bincount(bucket)[bucket] > 1)
        if len(several):
            a, b = table_links(bucket[several], utf8(table["sketch"])[0].reshape(len(bucket), -1)[several], least)
            docs = table["doc_id"].to_numpy()[several]
            yield pa.RecordBatch.from_arrays([pa.array(docs[a]), pa.array(docs[b])], ["a", "b"])


def alike(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between sets with 100 * intersection >= percent * union, as many as join the same sets.

    A set is intersected with all others at once. Sets within the largest component needn't be: any link that
    could still join two components has an end outside it.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    begins = np.cumsum(counts) - counts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    root, done = np.arange(len(sets)), np.zeros(len(sets), bool)
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while True:
        largest = np.bincount(root).argmax()
        rest = np.flatnonzero(~done & (root != largest)) if len(a) else np.flatnonzero(~done)
        if not len(rest):
            return a, b
        one = int(rest[0])
        done[one] = True
        own = codes[bounds[one]:bounds[one + 1]]
        common = np.bincount(holders[ragged(begins[own], counts[own])], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes + sizes[one] - common))
        linked = linked[root[linked] != root[one]]
        if len(linked):
            a, b = np.append(a, linked), np.append(b, np.full(len(linked), one))
            root = roots(len(sets), a, b)


def _family_links(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links texts of a family by their full sets."""
    for table in whole_groups(batches, ["family", "left", "right"]):
        keys = [table[c].to_numpy() for c in ("family", "left", "right")]
        starts = np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])).tolist()
        docs, links = table["doc_id"].to_numpy(), []
        for start, stop in zip(starts, [*starts[1:], len(docs)], strict=True):
            sets = [s for part in text_sets(table["text"].slice(start, stop - start), size) for s in part]
            a, b = alike(sets, percent)
            links.append((docs[start + a], docs[start + b]))
        a, b = (np.concatenate(x) for x in zip(*links, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Links texts whose sets of ``size``-word shingles are alike by at least ``percent``.

    Words are split at white space, with A-Z lower-cased. A text with fewer words is one shingle; one without words, or
    a null, has none and is linked with nothing. Returns doc_id, n_shingles, component_id (the smallest id that a text
    reaches over links) and kept (whether that is its own), a row per row of ``docs``. Keys are not null.
    """
    texts = texts_of(docs, key, text)
    signed = kept(_signatures(texts, size), "signatures")
    # equal sets are one class, which its smallest id stands for
    classes = kept(signed.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")), "classes")
    heads = signed.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").filter("n_shingles > 0")

    halves = heads.select("doc_id", "sketch", F.posexplode("halves").alias("place", "half"))
    halves = halves.select(F.xxhash64("place", "half").alias("bucket"), "doc_id", "sketch")
    dealt = in_blocks(halves, "bucket", "doc_id", BUCKET_ROWS).repartition("bucket", "left", "right")
    least = least_matches(percent / 100)
    candidates = map_batches(dealt.sortWithinPartitions("bucket", "left", "right"),
                             lambda batches: _bucket_links(batches, least), "a long, b long")
    families = kept(components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("family")), "families")

    weighed = texts.withColumn("weight", 1 + F.floor(F.octet_length("text") / TEXT_BYTES)).join(families, "doc_id")
    members = in_blocks(weighed, "family", "doc_id", FAMILY_TEXTS, "weight").repartition("family", "left", "right")
    confirmed = map_batches(members.sortWithinPartitions("family", "left", "right"),
                            lambda batches: _family_links(batches, size, percent), "a long, b long")
    joined = components(confirmed).select(F.col("node").alias("head"), "component")

    found = (classes.join(joined, "head", "left").select("digest", F.coalesce("component", "head").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))
