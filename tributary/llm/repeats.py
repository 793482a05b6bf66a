"""Removing passages that stand earlier in the corpus, by a distributed suffix array over anchored suffixes.

A suffix for every byte would be many times the corpus. Each 100-byte window instead belongs to the 32-byte gram in it
with the smallest hash, which stands alike in equal windows. Consecutive windows around the same gram form a run: one suffix that
leads with that gram. Sampled splitters range-partition the runs by their leading gram and then by content and place, so that
even a passage that all documents share is spread. In a sorted bucket a run equal to the one before it stands
earlier as a whole. Runs that share a gram but differ, and those at a bucket's ends, whose equals may lie across the boundary, are brought
together with their bytes; there every suffix is sorted by multikey quicksort and compared with its neighbour.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import SLICE_BYTES, kept, map_batches, row_slices, texts_of, utf8, whole_groups
from tributary.llm.hashes import Substrings
from tributary.llm.links import in_blocks

#: Bytes of a passage that is removed if it stands earlier, and of the grams that anchor it.
WINDOW, GRAM = 100, 32
#: Bits that hold a gram's place among the bytes that are worked on at once.
PLACE = np.uint64((1 << 24) - 1)
#: Text bytes whose runs make a bucket, unless the session asks for more partitions.
BUCKET_BYTES = 256_000_000
#: Documents from which the splitters are taken, or one for every two buckets if that is more. They only balance the buckets.
SPLITTER_DOCUMENTS = 1_000
#: Runs with the same gram that are compared in one task; more are dealt in blocks.
GRAM_RUNS = 20_000


def runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of windows of some texts: row, start, windows, gram hash, content hash."""
    base, data = int(offsets[0]), data[offsets[0]:offsets[-1]]
    if len(data) < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64))
    hashes = Substrings(data)
    grams = hashes.every(GRAM)
    # the hash's upper bits and the place, so that the first of equal grams is the smallest
    least, span, width = grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), 1, WINDOW - GRAM + 1
    while span < width:  # the smallest over 2, 4, 8 ... grams, then over all of a window's
        step = min(span, width - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    anchor = (least & PLACE).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:len(anchor)] == row[WINDOW - 1:]
    new = inside & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (row[1:len(anchor)] != row[:len(anchor) - 1])])
    starts = np.flatnonzero(new)
    windows = np.diff(np.append(np.cumsum(inside)[starts], inside.sum() + 1))
    content = hashes.of(starts, starts + windows - 1 + WINDOW).view(np.int64)
    return row[starts], starts - (offsets[row[starts]] - base), windows, (grams[anchor[starts]] >> np.uint64(16)).astype(np.int64), content


def _parts(offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first row, bytes left out before it, bounds): a few megabytes of text at a time, very long texts in parts.

    The parts of a text overlap by less than a window, so each window is in one of them.
    """
    for first, stop in row_slices(np.diff(offsets)):
        start, end = int(offsets[first]), int(offsets[stop])
        if stop - first > 1 or end - start <= 2 * SLICE_BYTES:
            yield first, 0, offsets[first:stop + 1]
        else:
            for at in range(start, end - WINDOW + 1, SLICE_BYTES):
                yield first, at - start, np.array([at, min(end, at + SLICE_BYTES + WINDOW - 1)])


def _splitters(texts: DataFrame, documents: int, buckets: int) -> np.ndarray:
    """Rows (gram, content, doc_id, start) that part the runs into about equal buckets, from a small sample."""
    share = max(SPLITTER_DOCUMENTS, buckets // 2) / max(1, documents)
    sample = texts.filter(F.pmod(F.xxhash64("doc_id", F.lit("splitter")), F.lit(1_000_000)) < share * 1_000_000)
    found = map_batches(sample, _run_rows(np.zeros((0, 4), np.int64)), RUN_SCHEMA).select("gram", "content", "doc_id", "start").toPandas().to_numpy(np.int64)
    found = found[np.lexsort(found.T[::-1])]
    return found[np.linspace(0, len(found), buckets + 1).astype(int)[1:-1]] if len(found) else found


RUN_SCHEMA = "bucket int, gram long, content long, doc_id long, start int, windows int"


def _run_rows(splitters: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the runs of each batch, with the bucket between splitters where each belongs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch["doc_id"].to_numpy()
            data, offsets = utf8(batch["text"])
            for first, shift, bounds in _parts(offsets):
                row, start, windows, gram, content = runs(data, bounds)
                doc, start = docs[first + row], start + shift
                bucket = np.searchsorted(splitters[:, 0], gram, side="left")
                past = np.searchsorted(splitters[:, 0], gram, side="right")
                tied = np.flatnonzero(bucket < past)
                while len(tied):  # splitters with the same gram: content and place decide
                    key, bound = np.stack([content[tied], doc[tied], start[tied]], axis=1), splitters[bucket[tied], 1:]
                    differs = key != bound
                    at = (np.arange(len(tied)), differs.argmax(axis=1))
                    tied = tied[~differs.any(axis=1) | (key[at] > bound[at])]
                    bucket[tied] += 1
                    tied = tied[bucket[tied] < past[tied]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int32()), pa.array(gram), pa.array(content), pa.array(doc),
                     pa.array(start, pa.int32()), pa.array(windows, pa.int32())],
                    ["bucket", "gram", "content", "doc_id", "start", "windows"])
    return run


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of a bucket that stand earlier as a whole (gram null) and those whose windows must be compared one by one.

    Only the runs with one gram are held together, not the bucket.
    """
    tables = whole_groups(batches, ["gram"])
    table, begins = next(tables, None), True
    while table is not None:
        after = next(tables, None)
        gram, content = (table[c].to_numpy() for c in ("gram", "content"))
        other_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
        other = other_gram | np.concatenate([[True], content[1:] != content[:-1]])
        group = np.cumsum(other_gram) - 1
        several = np.bincount(group, other) > 1
        several[0] |= begins  # equal runs may lie in the bucket before
        several[-1] |= after is None
        open_ = other & several[group]
        chosen = table.select(["doc_id", "start", "windows"]).append_column("gram", pa.array(gram, mask=~open_)).filter(pa.array(~other | open_))
        yield from chosen.combine_chunks().to_batches()
        table, begins = after, False


def sorted_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of ``data`` that start at ``at``, in order of their bytes and then as given, and which equal the one before.

    Multikey quicksort, eight bytes at a time: only windows that are equal so far are sorted by the next eight.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k:k + len(data)]
    order = np.argsort(words[at], kind="stable")
    first = words[at[order]]
    new = np.concatenate([[True], first[1:] != first[:-1]])
    for depth in [*range(8, WINDOW - 8, 8), WINDOW - 8]:
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(tied):
            break
        group, word = np.cumsum(new)[tied], words[at[order[tied]] + depth]
        again = np.lexsort((word, group))
        order[tied], word, group = order[tied][again], word[again], group[again]
        new[tied[1:]] |= word[1:] != word[:-1]
        new[tied[1:]] |= group[1:] != group[:-1]
    return order, ~new


def _run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that must be compared."""
    for batch in batches:
        rows = [(run["gram"], doc, run["start"], data[run["start"]:run["start"] + run["windows"] - 1 + WINDOW])
                for doc, data, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "data", "runs")), strict=True) for run in found]
        columns = list(zip(*rows, strict=True)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)],
                                         ["gram", "doc_id", "start", "data"])


def _compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the windows that stand earlier among the runs with the same gram.

    A run dealt to several pairs of blocks can come more than once. It counts once, as its copy doesn't stand earlier.
    """
    for table in whole_groups(batches, ["gram", "left", "right"]):
        doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
        order = np.lexsort((start, doc))
        new = np.concatenate([[True], (np.diff(doc[order]) != 0) | (np.diff(start[order]) != 0)])
        table = table.take(pa.array(order[new]))
        data, offsets = utf8(table["data"])
        base, windows = offsets[:-1] - offsets[0], np.diff(offsets) - WINDOW + 1
        row = np.repeat(np.arange(len(base)), windows)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        order, equal = sorted_windows(data[offsets[0]:offsets[-1]], base[row] + inner)
        again = np.zeros(len(row), bool)
        again[order[equal]] = True
        edge = np.flatnonzero(again & ~np.concatenate([[False], again[:-1] & (row[1:] == row[:-1])]))
        last = np.flatnonzero(again & ~np.concatenate([again[1:] & (row[1:] == row[:-1]), [False]]))
        start = table["start"].to_numpy()[row[edge]] + inner[edge]
        yield pa.RecordBatch.from_arrays([pa.array(table["doc_id"].to_numpy()[row[edge]]), pa.array(start, pa.int32()),
                                          pa.array(start + last - edge + WINDOW, pa.int32())], ["doc_id", "start", "stop"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans of bytes (doc_id, start, stop) that together cover all that stands earlier; they may overlap.

    ``texts`` has doc_id and text. Earlier means in a document with a smaller id, or before in the same one.
    """
    documents, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    buckets = max(2, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // BUCKET_BYTES))
    rows = map_batches(texts, _run_rows(_splitters(texts, documents, buckets)), RUN_SCHEMA)
    ordered = rows.repartitionById(buckets, "bucket").sortWithinPartitions("gram", "content", "doc_id", "start")
    compared = kept(map_batches(ordered, _compare_runs, "doc_id long, start int, windows int, gram long"), "runs")

    open_ = compared.dropna(subset=["gram"]).groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "windows")).alias("runs"))
    held = map_batches(texts.select("doc_id", F.col("text").cast("binary").alias("data")).join(open_, "doc_id"),
                       _run_bytes, "gram long, doc_id long, start int, data binary")
    dealt = in_blocks(kept(held, "run-bytes"), "gram", ["doc_id", "start"], GRAM_RUNS).repartition("gram", "left", "right")
    parts = map_batches(dealt.sortWithinPartitions("gram", "left", "right"), _compare_windows, "doc_id long, start int, stop int")
    return parts.union(compared.filter("gram IS NULL").select("doc_id", "start", (F.col("start") + F.col("windows") - 1 + WINDOW).cast("int")))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, those that touch or overlap made one."""
    joined: list[tuple[int, int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(stop, joined[-1][1])
        else:
            joined.append((start, stop))
    return joined


def cut(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the merged ``spans``."""
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Removes every byte covered by a 100-byte string that also starts earlier in the corpus.

    Texts are UTF-8 (null: empty) and matches don't cross documents. All strings are judged on the input, not on what is left. Returns doc_id, n_bytes,
    n_removed, n_spans, kept_sha256 (of the remaining bytes) and kept, what remains as text without characters cut in two, a row per document. Keys are unique and not null.
    """
    texts = texts_of(docs, key, text)
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data, found in zip(*(batch[c].to_pylist() for c in ("doc_id", "data", "spans")), strict=True):
                removed = merged(found or [])
                left = cut(data, removed)
                rows.append((doc, len(data), len(data) - len(left), len(removed), hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return map_batches(texts.select("doc_id", F.col("text").cast("binary").alias("data")).join(spans, "doc_id", "left"), run,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
