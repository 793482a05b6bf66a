"""Encoding text by its space-led chunks, each distinct chunk once.

Byte-level tokenizers split text before they merge bytes, and no token crosses
a space that follows or precedes other text. So a text is cut at
those spaces, a batch's distinct chunks are found by Arrow, only those not seen lately
are encoded, and the ids are laid out by numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tributary.llm.batches import SLICE_BYTES, plain, ragged, row_slices, utf8

#: How byte-level BPE vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPLIT = regex.compile(SPLIT)
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space inside a longer run of white space, where a cut could part a token.
_IN_RUN = f"{_WHITE} (?:{_WHITE}|$)|^ (?:{_WHITE}|$)"


def pieces(text: str) -> list[str]:
    """The matches of the split pattern, which cover the whole text."""
    return _SPLIT.findall(text)


class ChunkEncoder:
    """Turns texts into token ids with ``encode``, a function from chunks to their ids.

    Ids of chunks are kept between calls. Beyond ``remembered`` chunks a new generation begins, and those not met
    again in it are forgotten, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], remembered: int = 300_000):
        self.encode_new, self.remembered = encode, remembered
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, chunks: list[str]) -> list[bytes]:
        if len(self.known) > self.remembered:
            self.older, self.known = self.known, {}
        new = []
        for chunk in dict.fromkeys(c for c in chunks if c not in self.known):
            ids = self.older.get(chunk)
            if ids is None:
                new.append(chunk)
            else:
                self.known[chunk] = ids
        self.known.update(zip(new, (np.asarray(x, np.uint32).tobytes() for x in self.encode_new(new)), strict=True))
        return [self.known[c] for c in chunks]

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """The ids of each text (without nulls), in order."""
        texts = plain(texts).cast(pa.large_string())
        sizes = np.diff(utf8(texts)[1])
        for start, stop in row_slices(sizes, 4 * SLICE_BYTES):
            yield from self._encode_slice(texts.slice(start, stop - start))

    def _encode_slice(self, texts: pa.Array) -> Iterator[np.ndarray]:
        in_run = pc.match_substring_regex(texts, _IN_RUN)
        odd = np.flatnonzero(in_run.to_numpy(zero_copy_only=False))
        split = pc.split_pattern(pc.if_else(in_run, "", texts), " ")
        ends = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        chunks = [" " + chunk for chunk in coded.dictionary.to_pylist()]
        # the first chunk of a text has no space before it
        firsts = coded.dictionary.take(coded.indices.take(pa.array(ends[:-1]))).to_pylist()
        codes[ends[:-1]] = len(chunks) + np.arange(len(firsts))
        ids = self._ids(chunks + firsts)
        sizes = np.array([len(x) for x in ids], np.int64) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        lengths = sizes[codes]
        laid = flat[ragged((np.cumsum(sizes) - sizes)[codes], lengths)]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[ends]
        whole = {row: np.frombuffer(b"".join(self._ids(pieces(texts[row].as_py()))), np.uint32) for row in odd.tolist()}
        for row in range(len(texts)):
            yield whole[row] if row in whole else laid[bounds[row]:bounds[row + 1]]
