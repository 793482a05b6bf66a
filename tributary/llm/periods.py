"""Periodic runs: stretches in which a text says the same words over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that is at least four periods
and six words long and that neither neighbour extends. Looping text of that kind is what broken pages and generators leave.

Periods from ``b`` to ``2b - 1``, ``b`` a power of two, are looked for with blocks of ``b`` words: a run with such a
period holds a whole block, and the same words stand one period later. The summed squared differences between each
block and all places of the window behind it are a convolution, computed in whole numbers modulo a prime by a
number-theoretic transform. Where a sum is zero the block occurs again; that distance is then extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.batches import map_batches, ragged, row_slices, texts_of, utf8
from tributary.llm.hashes import Substrings, mix

#: Least length of a run in periods, and in words.
PERIODS, WORDS = 4, 6
#: A prime with roots of unity up to order 2^21 whose residues multiply exactly in doubles, and a generator of its units.
PRIME, GENERATOR = 23_068_673, 3
#: Numbers that are transformed at once, so that they stay in a core's cache.
AT_ONCE = 1 << 16


def _reduced(values: np.ndarray) -> np.ndarray:
    """Residues between -PRIME / 2 and PRIME / 2, in place; exact below 2^53."""
    quotient = values * (1 / PRIME)
    np.rint(quotient, out=quotient)
    quotient *= PRIME
    values -= quotient
    return values


@lru_cache(maxsize=None)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first ``size`` / 2 powers of a root of unity of that order, as a column."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _reduced(powers * float(pow(root, len(powers), PRIME)))])
    return powers[:, None]


@lru_cache(maxsize=None)
def _mirror(size: int) -> np.ndarray:
    """Where the coefficient -k lies for each k, in the order in which :func:`_transform` leaves them."""
    place = np.zeros(1, np.int64)
    while len(place) < size:
        place = np.concatenate([2 * place, 2 * place + 1])
    return place[-place % size]


def _transform(blocks: np.ndarray) -> np.ndarray:
    """Each column, followed by as many zeros, transformed; the order of the coefficients is that of reversed bits."""
    half, columns = blocks.shape
    values = np.concatenate([blocks, _reduced(blocks * _roots(2 * half, False))])
    size, steps = half, 0
    while size > 1:
        pairs = values.reshape(-1, 2, size // 2, columns)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        difference *= _roots(size, False)
        pairs[:, 1] = _reduced(difference)
        size, steps = size // 2, steps + 1
        if steps % 4 == 0:  # sums double with every step
            _reduced(values)
    return _reduced(values)


def _first_half(values: np.ndarray) -> np.ndarray:
    """Undoes :func:`_transform`, but for a factor of the length, and gives the first half of each column."""
    length, columns = values.shape
    size, steps = 2, 0
    while size < length:
        pairs = values.reshape(-1, 2, size // 2, columns)
        turned = _reduced(pairs[:, 1] * _roots(size, True))
        np.subtract(pairs[:, 0], turned, out=pairs[:, 1])
        pairs[:, 0] += turned
        size, steps = 2 * size, steps + 1
        if steps % 4 == 0:
            _reduced(values)
    return values[:length // 2] + _reduced(values[length // 2:] * _roots(length, True))


def repeated_blocks(words: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks, and distances from ``block`` to 2 * ``block`` - 1 at which the same words stand again.

    A few pairs may be wrong, as sums are only known modulo the prime; none is missing.
    """
    count = -(-len(words) // block)
    padded = np.zeros((count + 3) * block)
    padded[:len(words)] = words % PRIME + 1
    squares = np.concatenate([[0], np.cumsum(padded * padded % PRIME)])
    sums = (squares[block:] - squares[:-block]) % PRIME  # of the block's length from each place on
    _reduced(padded)
    sign = np.repeat([1.0, -1.0], block)[:, None]
    starts, distances = [], []
    step = max(6, AT_ONCE // (2 * block))
    for first in range(0, count, step):
        last = min(first + step, count)
        seen = _transform(np.ascontiguousarray(padded[first * block:(last + 2) * block].reshape(-1, block).T))
        window = seen[:, 1:-1] + sign * seen[:, 2:]  # two blocks in a row, as a shift by half the length turns signs
        products = _first_half(_reduced(window * seen[_mirror(2 * block), :-2]))
        both = sums[(first + 1) * block:(last + 1) * block].reshape(-1, block).T + sums[first * block:last * block:block]
        distance, at = np.nonzero(_reduced(both % PRIME * (2 * block) - 2 * products) == 0)
        starts.append((first + at) * block)
        distances.append(distance + block)
    return np.concatenate(starts or [np.zeros(0, np.int64)]), np.concatenate(distances or [np.zeros(0, np.int64)])


def _common(hashes: Substrings, one: np.ndarray, other: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``one`` and ``other`` on (or before them, going ``back``) are equal, up to ``most``."""
    length = np.zeros(len(one), np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        tried = length + step
        open_ = np.flatnonzero(tried <= most)
        a, b, size = one[open_], other[open_], tried[open_]
        same = (hashes.of(a - size, a) == hashes.of(b - size, b)) if back else (hashes.of(a, a + size) == hashes.of(b, b + size))
        length[open_[same]] += step
        step //= 2
    return length


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, in order of start and end.

    ``words`` are numbers that stand for words, text after text; text ``k`` lies between ``bounds[k]`` and ``bounds[k + 1]``.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")  # longest first, so that texts long enough for a block lie in front
    laid = words[ragged(bounds[:-1][order], sizes[order])]
    ends = np.cumsum(sizes[order])
    text_end, text_start = np.repeat(ends, sizes[order]), np.repeat(ends - sizes[order], sizes[order])
    hashes = Substrings(laid, mix(np.arange(1, int(laid.max(initial=0)) + 2, dtype=np.uint64)))
    found = []
    reach = np.zeros(len(laid), np.int64)  # how far the runs found so far go that start at each word or before
    block = 1
    while (texts := int((sizes >= max(WORDS, PERIODS * block)).sum())):
        at, distance = repeated_blocks(laid[:ends[texts - 1]], block)
        after = at + distance + block
        # two equal blocks within a run of a smaller period belong to no other run
        new = (after <= text_end[at]) & (after > reach[at])
        at, distance = at[new], distance[new]
        start = at - _common(hashes, at, at + distance, at - text_start[at], back=True)
        end = at + distance + _common(hashes, at, at + distance, text_end[at] - at - distance, back=False)
        long = end - start >= np.maximum(WORDS, PERIODS * distance)
        found.append(np.unique(np.stack([start[long], end[long], distance[long]]), axis=1))
        np.maximum.at(reach, start[long], end[long])
        np.maximum.accumulate(reach, out=reach)
        block *= 2
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    back = bounds[:-1][order] - (ends - sizes[order])  # from the places here to those given
    moved = back[np.searchsorted(ends, start, side="right")]
    start, end = start + moved, end + moved
    first = np.lexsort((period, end, start))
    start, end, period = start[first], end[first], period[first]
    # a stretch is found with its smallest period and with multiples of that
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])]) if len(start) else np.zeros(0, bool)
    return start[smallest], end[smallest], period[smallest]


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in ``data``, and which words belong to which text. Spaces and bytes 9 to 13 part words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = inside[1:] != inside[:-1]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets[1:-1]] = True  # a word ends with its text
    starts = np.flatnonzero(inside[1:] & (change | edge))
    ends = np.flatnonzero(inside[:-1] & (change | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def _report(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repetitions."""
    data, offsets = utf8(texts)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    starts, ends, bounds = _word_bounds(data, offsets)
    coded = pa.array(Substrings(data).of(starts, ends)).dictionary_encode().indices.to_numpy().astype(np.int64)
    start, end, period = find_runs(coded, bounds)

    change = np.zeros(len(coded) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    per_text = np.searchsorted(kept, bounds)
    sizes = ends[kept] - starts[kept] + 1  # with the space behind
    places = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.append(data, np.uint8(32))[ragged(starts[kept], sizes)]
    joined[places[1:] - 1] = 32
    filled = per_text[1:] > per_text[:-1]
    joined = np.delete(joined, places[per_text[1:][filled]] - 1)  # no space behind a text's last word
    cuts = places[per_text] - np.concatenate([[0], np.cumsum(filled)])
    collapsed = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(joined)])

    owner = np.searchsorted(bounds, start, side="right") - 1
    fields = pa.StructArray.from_arrays([pa.array(start - bounds[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds).astype(np.int32)), fields)
    return runs, collapsed.cast(pa.string())


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, runs and collapsed for every whole document.

    ``runs`` lists start, length (both in words) and smallest period of each run in order of start, then period.
    ``collapsed`` holds the words joined by single spaces, without those that a run has repeated: of each run its first
    period stays. A null text is an empty one: no runs, and nothing collapsed. Repeated rows are each reported.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in row_slices(np.diff(utf8(batch["text"])[1])):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_report(part["text"])], ["doc_id", "runs", "collapsed"])

    return map_batches(texts_of(docs, key, text), run,
                       "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
