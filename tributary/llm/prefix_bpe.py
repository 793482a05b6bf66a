"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid last token: the one with which
the encoding of that prefix ends. Storing it for each prefix gives the encoding of
the whole by walking back, lets bytes be appended exactly, and confines the work after an
edit to the bytes that follow it until the stored tokens agree again.
A token can end a prefix if it may follow the last token of the prefix before it,
that is, if merging the two tokens' bytes leaves both as they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.batches import map_batches, ragged, texts_of
from tributary.llm.chunks import ChunkEncoder, pieces

RANK_FILE = "byte_bpe_50k.tiktoken"


class Vocabulary:
    """Tokens by rank, how each was merged, and which may stand side by side."""

    def __init__(self, tokens: dict[bytes, int]):
        self.rank = tokens
        self.longest = max(map(len, tokens))
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(tokens.items(), key=lambda x: x[1]):
            for cut in range(1, len(token)):
                left, right = tokens.get(token[:cut], rank), tokens.get(token[cut:], rank)
                if left < rank and right < rank and self._apart(left, right):
                    self.halves[rank] = left, right
                    self.merged[left, right] = rank
                    break
        self.fits.clear()

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a file with a base64 token and its rank in each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _apart(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, side by side, merge into just these two.

        Undoes the merges next to the border, latest first. If the two parts that then
        touch could have merged before the undone merge took place, the border wouldn't have lasted.
        Of equal merges the left one comes first.
        """
        before = len(self.rank) + 1
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if left > right and left in self.halves or right not in self.halves:
                if left not in self.halves:
                    return True
                before, left = left, self.halves[left][1]
            else:
                before, right = right + 1, self.halves[right][0]

    def may_follow(self, left: int, right: int) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) > 1_000_000:
                self.fits.clear()
            known = self.fits[left, right] = self._apart(left, right)
        return known


class Prefixes:
    """The last token of every prefix of a byte string that can grow and be edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = []
        self.size: list[int] = []
        self.append(data)

    def _extend(self, stop: int) -> None:
        """Works out the last tokens of the prefixes up to ``stop`` bytes that aren't stored yet."""
        vocabulary, data, last, size = self.vocabulary, self.data, self.last, self.size
        rank, fits, longest = vocabulary.rank.get, vocabulary.fits.get, vocabulary.longest
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = rank(data[start:end])
                if token is None:
                    continue
                if start:
                    fit = fits((last[start - 1], token))
                    if not (vocabulary.may_follow(last[start - 1], token) if fit is None else fit):
                        continue
                last.append(token)
                size.append(end - start)
                break
            else:
                raise ValueError(f"no token of the vocabulary ends at byte {end}")

    def append(self, data: bytes) -> None:
        """Adds bytes at the end; nothing stored changes."""
        self.data += data
        self._extend(len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Puts ``data`` in place of the bytes from ``start`` to ``stop``; returns how many prefixes were worked out anew.

        Once the tokens agree with the old ones over the length of the longest
        token, all later ones do as well, and are kept.
        """
        old_last, old_size = self.last[stop:], self.size[stop:]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start:], self.size[start:]
        alike, edited = 0, start + len(data)
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            if end > edited:
                at = end - edited - 1
                alike = alike + 1 if (self.last[-1], self.size[-1]) == (old_last[at], old_size[at]) else 0
                if alike >= self.vocabulary.longest:
                    self.last += old_last[at + 1:]
                    self.size += old_size[at + 1:]
                    return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= self.size[end - 1]
        return found[::-1]


class Codec:
    """Texts to ids, each match of the split pattern on its own, and ids back to bytes."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary.load(path)
        tokens = sorted(self.vocabulary.rank, key=self.vocabulary.rank.__getitem__)
        self.ranks = np.array([self.vocabulary.rank[t] for t in tokens])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.known: dict[str, list[int]] = {}
        self.encoder = ChunkEncoder(lambda chunks: [self._chunk(c) for c in chunks])

    def _chunk(self, chunk: str) -> list[int]:
        found: list[int] = []
        if len(self.known) > 400_000:
            self.known.clear()
        for piece in pieces(chunk):
            ids = self.known.get(piece)
            if ids is None:
                data = piece.encode()
                whole = self.vocabulary.rank.get(data)  # a token is its own encoding
                ids = self.known[piece] = Prefixes(self.vocabulary, data).ids() if whole is None else [whole]
            found += ids
        return found

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        return self.encoder.encode(texts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the tokens stand for, one after the other."""
        at = np.searchsorted(self.ranks, ids)
        return self.bytes[ragged(self.starts[at], self.sizes[at])].tobytes()


_codecs: dict[str, Codec] = {}


def codec(path: str) -> Codec:
    """The codec of a rank file, built once in each process."""
    if path not in _codecs:
        _codecs[path] = Codec(path)
    return _codecs[path]


def encode_texts(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The token ids of every whole text: doc_id, ids array<long>.

    ``ranks`` is the path of a rank file on every worker. A null text is empty and has no ids.
    Repeated rows stay; other columns of ``docs`` are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.astype(np.int64) for x in codec(ranks).encode(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int64()))], ["doc_id", "ids"])

    return map_batches(texts_of(docs, key, text), run, "doc_id long, ids array<long>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes of the ids of :func:`encode_texts`: doc_id, data. Null ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [codec(ranks).decode(np.array(x or [], np.int64)) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(data, pa.binary())], ["doc_id", "data"])

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, data binary")


def token_digests(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every whole text, decodes the ids again, and returns digests of both instead of the ids.

    doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and decoded_sha256,
    one row per row of ``docs``. Rows are treated as by :func:`encode_texts`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coder, counts, ids_digests, data_digests = codec(ranks), [], [], []
            for ids in coder.encode(batch["text"]):
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                data_digests.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(data_digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(texts_of(docs, key, text), run,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def rank_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
