"""Packing documents into sequences of fixed length with as little room left as possible.

Documents are tokenised where they lie and cut only if longer than a sequence.
The pieces are dealt evenly to groups of bounded size. Each group is packed best-fit first and then improved by a
local search: pieces are moved, or exchanged one for one or one for two, between sequences with room left, whenever
that increases the sum of their squared fills, so that the emptiest sequences run dry.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.batches import kept, map_batches, texts_of, whole_groups
from tributary.llm.chunks import SPLIT

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Pieces that are packed together; more gain nothing, as a group leaves about one sequence partly filled.
GROUP_PIECES = 20_000


class Packer:
    """Bins of equal capacity and the items in them."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths.astype(np.int64), capacity
        self.bin = np.zeros(len(lengths), np.int64)
        self.free: np.ndarray = np.zeros(0, np.int64)
        self._best_fit()

    def _best_fit(self) -> None:
        """Longest items first, each into the fullest bin that still has room."""
        by_room: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        rooms, free = 0, []  # rooms: bit r is set if a bin has r left
        for item in np.argsort(-self.lengths, kind="stable").tolist():
            length = int(self.lengths[item])
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                chosen = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
            else:
                room, chosen = self.capacity, len(free)
                free.append(room)
            self.bin[item], free[chosen] = chosen, room - length
            by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
        self.free = np.array(free, np.int64)

    def improve(self) -> None:
        """Empties the emptiest bins for as long as an exchange increases the squared fills."""
        least = -(-int(self.lengths.sum()) // self.capacity)
        stuck, moved = np.zeros(len(self.free), bool), False
        while int((self.free < self.capacity).sum()) > least:
            open_ = (self.free > 0) & (self.free < self.capacity) & ~stuck
            if not open_.any():
                if not moved:
                    return
                stuck[:], moved = False, False  # what the exchanges changed may have freed others
                continue
            source = int(np.argmax(np.where(open_, self.free, -1)))
            stuck[source] = not self._lighten(source)
            moved |= not stuck[source]

    def _lighten(self, source: int) -> bool:
        """Makes one exchange that fills another bin from ``source``; False if there is none."""
        others = np.flatnonzero((self.free[self.bin] > 0) & (self.bin != source)
                                & (self.free[self.bin] <= self.free[source]))
        length, room = self.lengths[others], self.free[self.bin[others]]
        pair = self._pairs(others)
        pair_length, pair_room = self.lengths[pair].sum(axis=0), self.free[self.bin[pair[0]]]
        for item in sorted(np.flatnonzero(self.bin == source).tolist(), key=lambda x: -self.lengths[x]):
            own = self.lengths[item]
            fits = np.flatnonzero(room >= own)
            if len(fits):
                self._move([item], int(self.bin[others[fits[np.argmin(room[fits])]]]))
                return True
            single = np.where((length < own) & (own - length <= room), own - length, 0)
            double = np.where((pair_length < own) & (own - pair_length <= pair_room), own - pair_length, 0)
            if max(single.max(initial=0), double.max(initial=0)) > 0:
                back = [others[single.argmax()]] if single.max(initial=0) >= double.max(initial=0) else list(pair[:, double.argmax()])
                target = int(self.bin[back[0]])
                self._move(back, source)
                self._move([item], target)
                return True
        return False

    def _pairs(self, items: np.ndarray) -> np.ndarray:
        """Two items of one bin, for all neighbours in length within each bin."""
        order = items[np.lexsort((self.lengths[items], self.bin[items]))]
        together = np.flatnonzero(self.bin[order[1:]] == self.bin[order[:-1]]) if len(order) else np.zeros(0, np.int64)
        return np.stack([order[together], order[together + 1]]) if len(together) else np.zeros((2, 0), np.int64)

    def _move(self, items: list, target: int) -> None:
        for item in items:
            self.free[self.bin[item]] += self.lengths[item]
            self.free[target] -= self.lengths[item]
            self.bin[item] = target


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there, gapless from 0. Lengths are 1 to ``capacity``."""
    packer = Packer(lengths, capacity)
    packer.improve()
    order = np.argsort(packer.bin, kind="stable")
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    new = np.concatenate([[True], packer.bin[order][1:] != packer.bin[order][:-1]]) if len(order) else np.zeros(0, bool)
    offsets = np.zeros(len(lengths), np.int64)
    offsets[order] = begins - np.maximum.accumulate(np.where(new, begins, 0))
    return packer.bin, offsets


class TextEncoder:
    """Token ids of texts under a byte-level BPE tokenizer file whose ids follow the order of its merges.

    The tokenizer's vocabulary is handed to tiktoken, which gives the same ids in half the time and remembers nothing.
    Only texts with a huge run of white space, which its split pattern can't take, are left to the tokenizer itself.
    """

    HUGE = 100_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # such vocabularies write a byte as its Latin-1 letter if that is printable, and as the next letter from 256 on if not
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        special = {str(token) for token in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(letters[c] for c in token): number for token, number in self.tokenizer.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.white = regex.compile(rf"\s{{{self.HUGE}}}")

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= self.HUGE and self.white.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once in each process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """The pieces of every whole document: doc_id, piece, start, length, ids_crc32.

    A document is its tokens and ``end_id``; a null or empty text is the end alone. Only longer ones than
    ``capacity`` are cut; all their pieces but the first are full.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        encoder, end = _encoder(tokenizer), np.array([end_id], np.uint32)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(doc, k, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes()))
                         for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(texts_of(docs, key, text), run,
                       "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   key: str = "doc_id", text: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. ``tokenizer`` is the path of
    a tokenizer file on every worker. An empty table gives no rows; repeated rows are packed each.
    """
    pieces = kept(cut_documents(docs, tokenizer, capacity, end_id, key, text), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["group"]):
            group = table["group"].to_numpy()
            for number in np.unique(group):
                part = table.filter(pa.array(group == number))
                bins, offsets = pack(part["length"].to_numpy(), capacity)
                part = part.drop(["group"]).append_column("sequence_id", pa.array((int(number) << 32) + bins))
                yield from part.append_column("offset", pa.array(offsets)).combine_chunks().to_batches()

    return map_batches(dealt.repartition("group").sortWithinPartitions("group", "doc_id", "piece"), run,
                       "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
