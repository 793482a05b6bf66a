"""Language identification by cross-parsing.

For each language some labelled text is kept in a suffix automaton, which holds all its substrings. A new text is
parsed into phrases, each the longest match from where the last one ended. Text of the same language has long matches
and so few phrases; the language that needs the fewest per letter wins.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import map_batches, row_slices, texts_of

UNDETERMINED = "und"
#: The classifier is fitted on about so many excerpts of labelled documents for each language, chosen by a hash of
#: their ids, of so many characters each. With fewer documents they are longer, so that every language has as much text.
EXCERPTS, EXCERPT_CHARS = 250, 200
#: Texts are parsed in blocks of so many letters, all blocks of a slice in step.
BLOCK = 512


class SuffixAutomaton:
    """All substrings of a string of small integers, as transitions between states; state 0 is the root.

    The transitions of all states share one row of slots. A state's own lie at its base plus the symbol, in slots that name it as
    their owner, so memory follows the number of transitions and not the alphabet.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        follow: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in symbols.tolist():
            state = len(follow)
            follow.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and symbol not in follow[at]:
                follow[at][symbol] = state
                at = link[at]
            if at >= 0:
                target = follow[at][symbol]
                if length[at] + 1 == length[target]:
                    link[state] = target
                else:
                    twin = len(follow)
                    follow.append(dict(follow[target]))
                    link.append(link[target])
                    length.append(length[at] + 1)
                    while at >= 0 and follow[at].get(symbol) == target:
                        follow[at][symbol] = twin
                        at = link[at]
                    link[target] = link[state] = twin
            last = state
        self._place(follow, alphabet)

    def _place(self, follow: list[dict[int, int]], alphabet: int) -> None:
        """Gives every transition a slot: states with many first, those with one wherever a slot is left."""
        slots: dict[int, int] = {}
        base, at = np.full(len(follow), alphabet, np.int32), alphabet
        for state in sorted((s for s, out in enumerate(follow) if len(out) > 1), key=lambda s: -len(follow[s])):
            while any(at + symbol in slots for symbol in follow[state]):
                at += 1
            slots.update((at + symbol, state) for symbol in follow[state])
            base[state] = at
        free = (slot for slot in itertools.count(alphabet) if slot not in slots)
        for state, slot in zip([s for s, out in enumerate(follow) if len(out) == 1], free, strict=False):
            base[state] = slot - next(iter(follow[state]))
        self.base = base
        ends = [(int(base[s]) + symbol, s, target) for s, out in enumerate(follow) for symbol, target in out.items()]
        self.owner = np.full(max((e[0] for e in ends), default=alphabet) + alphabet + 1, -1, np.int32)
        self.target = np.zeros(len(self.owner), np.int32)
        for slot, state, target in ends:
            self.owner[slot], self.target[slot] = state, target

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where each state goes with its symbol; 0 if nowhere, as no transition leads to the root."""
        slots = self.base[states] + symbols
        return self.target[slots] * (self.owner[slots] == states)

    def phrases(self, blocks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The phrases of each column of ``blocks``, of which the first ``lengths`` rows count; lengths must not increase."""
        count = np.zeros(blocks.shape[1], np.int32)
        state = np.zeros(blocks.shape[1], np.int32)
        live = np.searchsorted(-lengths, -np.arange(len(blocks)), side="left")
        for symbols, n in zip(blocks, live.tolist(), strict=True):
            if not n:
                break
            symbols = symbols[:n]
            after = self.follow(state[:n], symbols)
            broken = after == 0
            after[broken] = self.follow(state[:n][broken] * 0, symbols[broken])
            count[:n] += broken
            state[:n] = after
        return count + (lengths > 0)


class Languages:
    """Automata of several languages over a shared alphabet of letters."""

    def __init__(self, samples: dict[str, list[str]]):
        joined = {name: "\n".join(texts).lower() for name, texts in sorted(samples.items())}
        letters = sorted({c for text in joined.values() for c in text if c.isalpha()})
        #: Symbol 0 is all that is no letter, 1 a letter that no sample has.
        self.codes = np.zeros(0x110000, np.uint16)
        self.codes[[c for c in range(0x110000) if chr(c).isalpha()]] = 1
        for k, letter in enumerate(letters):
            self.codes[[ord(c) for c in {letter, letter.upper()} if len(c) == 1]] = k + 2
        self.names = list(joined)
        self.automata = [SuffixAutomaton(self.symbols(text)[0], len(letters) + 2) for text in joined.values()]

    def symbols(self, text: str) -> tuple[np.ndarray, bool]:
        """The text's letters and, for each run of anything else, one gap; whether there is a letter."""
        codes = self.codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        gap = codes == 0
        codes = codes[~gap | np.concatenate([[True], ~gap[:-1]])[:len(gap)]]
        return codes, bool((codes > 0).any())

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of each text and how much fewer phrases it takes than the next one, from 0 to 1."""
        coded = [self.symbols(text) for text in texts]
        sizes = np.array([len(c) for c, _ in coded], np.int64)
        flat = np.concatenate([c for c, _ in coded]) if coded else np.zeros(0, np.uint16)
        blocks_of = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks_of)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks_of) - blocks_of, blocks_of)
        length = np.minimum(sizes[owner] - number * BLOCK, BLOCK)
        order = np.argsort(-length, kind="stable")
        start = ((np.cumsum(sizes) - sizes)[owner] + number * BLOCK)[order]
        owner, length = owner[order], length[order]
        padded = np.concatenate([flat, np.zeros(BLOCK, np.uint16)])
        table = padded[start[None, :] + np.arange(BLOCK)[:, None]]
        phrases = np.array([np.bincount(owner, a.phrases(table, length), len(texts)) for a in self.automata])
        found = []
        for row, (_, letters) in enumerate(coded):
            if not letters or not self.names:
                found.append((UNDETERMINED, 0.0))
                continue
            best = int(phrases[:, row].argmin())
            others = np.delete(phrases[:, row], best)
            found.append((self.names[best], float(1 - phrases[best, row] / others.min()) if len(others) else 1.0))
        return found


def learn(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          excerpts: int = EXCERPTS) -> Languages:
    """Languages from labelled documents; rows whose text or label is null teach nothing.

    Only excerpts reach the calling process: about ``excerpts`` for each language, however many documents there are.
    """
    rows = labelled.select(labelled[key].alias("doc_id"), labelled[text].alias("text"), labelled[lang].alias("lang")).dropna()
    rows = rows.filter(F.length("text") > 0)
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Languages({})
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, excerpts / n))])
    chosen = rows.filter(F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    chars = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, EXCERPT_CHARS * excerpts // min(n, excerpts))])[F.col("lang")]
    middle = F.greatest(F.lit(1), ((F.length("text") - chars) / 2).cast("int"))
    samples: dict[str, list[str]] = {name: [] for name in counts}
    for row in chosen.select("doc_id", "lang", F.substring("text", middle, chars).alias("part")).sort("doc_id").collect():
        samples[row["lang"]].append(row["part"])
    return Languages(samples)


def identify(docs: DataFrame, languages: Languages, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score.

    ``und`` with score 0 if the text is null or has no letter. A row per row of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # bounded by the excerpts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            found: list[tuple[str, float]] = []
            for start, stop in row_slices(np.array([len(t) for t in texts])):
                found += shared.value.predict(texts[start:stop])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return map_batches(texts_of(docs, key, text), run, "doc_id long, lang_pred string, score double")
