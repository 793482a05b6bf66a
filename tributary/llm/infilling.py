"""Fill-in-the-middle training texts: a document cut in three, its middle moved to the end.

A document is cut between units (runs of the letters A-Z, and single other characters) at two places drawn from a
digest of its id, so the same documents give the same texts on every run. Texts stay in Arrow's UTF-8 buffers:
:class:`SparseIndex` converts between bytes and characters and holds nothing for plain ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import map_batches, ragged, row_slices, texts_of, utf8

#: What marks the start of a text's prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class SparseIndex:
    """Converts byte offsets in UTF-8 text to character offsets and back.

    Only characters of several bytes are recorded: where they start, and how many bytes they and those before
    them take beyond one each. Between them both offsets grow alike.
    """

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))])
        self.character = self.at - self.excess[:-1]

    def characters(self, offsets: np.ndarray) -> np.ndarray:
        """Characters before each byte offset; offsets lie between characters."""
        return offsets - self.excess[np.searchsorted(self.at, offsets)]

    def bytes(self, characters: np.ndarray) -> np.ndarray:
        """Bytes before each character."""
        return characters + self.excess[np.searchsorted(self.character, characters)]


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes at which units start: each run of the letters A-Z and a-z, and each other character."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    start = (data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(start)


def arrange(data: np.ndarray, index: SparseIndex, cuts: np.ndarray, suffix_first: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the rearranged texts, and where each ends.

    ``cuts`` holds for each text the characters at which its prefix, middle and suffix start and at which it ends.
    """
    begin, middle, suffix, end = index.bytes(cuts)
    marks = np.frombuffer((PREFIX + SUFFIX + MIDDLE).encode(), np.uint8)
    size, mark = len(PREFIX), [np.full(len(begin), len(data) + k * len(PREFIX)) for k in range(3)]
    # six parts a text: mark, text, mark, text, mark, text
    starts = np.where(suffix_first, [mark[1], suffix, mark[0], begin, mark[2], middle], [mark[0], begin, mark[1], suffix, mark[2], middle])
    head, tail, between, sizes = middle - begin, end - suffix, suffix - middle, np.full(len(begin), size)
    lengths = np.where(suffix_first, [sizes, tail, sizes, head, sizes, between], [sizes, head, sizes, tail, sizes, between])
    starts[0, plain] = begin[plain]
    lengths[:, plain] = 0
    lengths[0, plain] = (end - begin)[plain]
    return np.concatenate([data, marks])[ragged(starts.T.ravel(), lengths.T.ravel())], np.cumsum(lengths.sum(axis=0))


def _draws(seed: int) -> list[Column]:
    """Four numbers below 2^32 from the id, the same on every run."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output for every whole document.

    ``n`` counts its units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` for the text
    as it was: that of ``plain_percent`` of all, of empty and null ones, and of those that hold a mark already.
    Both lengths are null for plain texts. Repeated rows give equal results.
    """
    first, second, kind, order = _draws(seed)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (kind % 100 >= 100 - plain_percent), "plain")
            .when(order % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = texts_of(docs, key, text).select("doc_id", "text", first.alias("first"), second.alias("second"), form.alias("form"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_slices(np.diff(utf8(batch["text"])[1])):
                yield _arranged(batch.slice(start, stop - start))

    return map_batches(rows, run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _arranged(rows: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = utf8(rows["text"])
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    index, starts = SparseIndex(data), unit_starts(data, offsets)
    units = np.searchsorted(starts, offsets)
    n = np.diff(units)
    drawn = np.sort([rows["first"].to_numpy() % (n + 1), rows["second"].to_numpy() % (n + 1)], axis=0)
    # a cut behind a text's last unit is where the next text starts
    middle, suffix = np.append(starts, len(data))[units[:-1] + drawn]
    cuts = index.characters(np.stack([offsets[:-1], middle, suffix, offsets[1:]]))
    form = rows["form"].to_numpy(zero_copy_only=False)
    plain = form == "plain"
    output, ends = arrange(data, index, cuts, form == "spm", plain)
    texts = pa.Array.from_buffers(pa.large_string(), len(n), [None, pa.py_buffer(np.concatenate([[0], ends])), pa.py_buffer(output)])
    lengths = [pa.array(cuts[k + 1] - cuts[k], mask=plain) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(n), rows["form"], *lengths, texts.cast(pa.string())],
                                      ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def restored(output: str = "output", form: str = "form") -> Column:
    """The document's text again, from a rearranged text and its form."""
    part = [F.get(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}"), k) for k in (1, 2, 3)]
    return (F.when(F.col(form) == "psm", F.concat(part[0], part[2], part[1]))
            .when(F.col(form) == "spm", F.concat(part[1], part[2], part[0])).otherwise(F.col(output)))
