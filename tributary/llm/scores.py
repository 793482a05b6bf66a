"""Scoring documents by language models learned from the corpus: word counts, and a gated recurrent network.

Words are counted over all training documents. The most frequent ones go to every task; those that are rarer are
looked up by a join. The network predicts the words it has as symbols of their own and all others as one, whose share is dealt by
their counts. Every task trains a replica on its documents, and their weighted mean is the model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import kept, map_batches, row_slices, texts_of, utf8
from tributary.llm.gated import GatedModel

#: Words that every task holds, and symbols of the network: the end of a text, all other words, and the most frequent words.
FREQUENT, SYMBOLS = 200_000, 1_024
END, OTHER = 0, 1
#: Texts are cut into parts of so many words for training, so that many can be read in step.
TRAINING_WORDS = 256
BLOCK = 4_096


def words_of(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.DictionaryArray]]:
    """(first row, row of each word, words): A-Z lower-cased, split at spaces and bytes 9 to 13, some megabytes at a time."""
    for start, stop in row_slices(np.diff(utf8(texts)[1])):
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.slice(start, stop - start)))
        words, row = lists.flatten(), pc.list_parent_indices(lists)
        some = pc.not_equal(words, "")
        yield start, row.filter(some).to_numpy(), words.filter(some).dictionary_encode()


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [pa.table({"word": w.dictionary, "n": np.bincount(w.indices.to_numpy(), minlength=len(w.dictionary))})
                     for _, _, w in words_of(batch["text"])]
            if parts:
                yield from pa.concat_tables(parts).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"]).combine_chunks().to_batches()

    return map_batches(texts, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon:
    """The most frequent words with their counts, and the totals over all words."""

    def __init__(self, words: pa.Array, counts: np.ndarray, tokens: int, types: int, texts: int):
        self.words, self.counts, self.tokens, self.types, self.texts = words, counts, tokens, types, texts
        #: Counts of the symbols, and what the words without a symbol have together.
        own = counts[:SYMBOLS - 2]
        self.rest_tokens, self.rest_types = tokens - texts - int(own.sum()), types - bool(texts) - len(own)
        self.symbol_counts = np.concatenate([[texts, self.rest_tokens], own]).astype(float)

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
        """Symbols of all texts, each closed by END; where each begins and the last ends; and the words by slices."""
        rows, codes, slices = [np.arange(len(texts))], [np.full(len(texts), END)], []
        for start, row, words in words_of(texts):
            at = pc.fill_null(pc.index_in(words.dictionary, self.words), -1).to_numpy()[words.indices.to_numpy()]
            slices.append((start, row, words, at))
            rows.append(start + row)
            codes.append(np.where((at >= 0) & (at < SYMBOLS - 2), at + 2, OTHER))
        row, code = np.concatenate([*rows[1:], rows[0]]), np.concatenate([*codes[1:], codes[0]])
        lengths = np.bincount(row, minlength=len(texts))
        return code[np.argsort(row, kind="stable")], np.concatenate([[0], np.cumsum(lengths)]), slices


def _lexicon(counts: DataFrame, texts: int) -> Lexicon:
    tokens, types = counts.agg(F.sum("n"), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    return Lexicon(top["word"].combine_chunks() if top.num_rows else pa.array([], pa.string()), top["n"].to_numpy(),
                   (tokens or 0) + texts, types + bool(texts), texts)


def train(texts: DataFrame, lexicon: Lexicon) -> GatedModel:
    """A network trained on all ``texts``: the mean of a replica for each task, weighted by the words it read."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, read = GatedModel(shared.value.symbol_counts), 0
        for batch in batches:
            symbols, bounds, _ = shared.value.symbols(batch["text"])
            parts = -(-np.diff(bounds) // TRAINING_WORDS)
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(bounds[:-1], parts) + inner * TRAINING_WORDS
            lengths = np.minimum(np.repeat(bounds[1:], parts) - starts, TRAINING_WORDS)
            for some in np.array_split(np.random.default_rng(1).permutation(len(starts)), -(-len(starts) // 1024)):
                model.learn(symbols, starts[some], lengths[some])
            read += len(symbols)
        if read:
            values = model.flat().astype(np.float64) * read
            blocks = np.array_split(values, -(-len(values) // BLOCK))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([float(read)] * len(blocks)),
                                              pa.array(blocks, pa.list_(pa.float64()))], ["block", "read", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[float, np.ndarray]] = {}
        for batch in batches:
            for block, read, values in zip(*(batch[c] for c in ("block", "read", "total")), strict=True):
                before = sums.get(block.as_py(), (0.0, 0.0))
                sums[block.as_py()] = before[0] + read.as_py(), before[1] + values.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s[0] for s in sums.values()]),
                                              pa.array([s[1] for s in sums.values()], pa.list_(pa.float64()))], ["block", "read", "total"])

    schema = "block int, read double, total array<double>"
    rows = map_batches(map_batches(texts, run, schema).repartition("block"), add, schema).collect()
    model = GatedModel(lexicon.symbol_counts)
    if rows:
        model.set_flat(np.concatenate([np.array(r["total"]) / r["read"] for r in sorted(rows, key=lambda r: r["block"])]))
    return model


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores every whole text by models learned from the rows where ``training``, a condition on doc_id, holds.

    A text's tokens are its words, A-Z lower-cased, and one end; a null text has the end alone. Returns doc_id, held_out, n_tokens, n_known (tokens that
    occur in training), train_tokens, base_score (log10 probability by counts, one added to each) and score (by the network), a row per document.
    Keys are unique and not null.
    """
    texts = texts_of(docs, key, text)
    taught = texts.filter(training)
    counts = kept(count_words(taught), "word-counts")
    lexicon = _lexicon(counts, taught.count())
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, train(taught, lexicon)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        logs = np.log10(lexicon.counts + 1.0)
        names = ["doc_id", "word", "times", "tokens", "known", "others", "logs", "other_logs", "score"]
        for batch in batches:
            docs, n = batch["doc_id"].to_numpy(), batch.num_rows
            symbols, bounds, slices = lexicon.symbols(batch["text"])
            scores = model.score(symbols, bounds[:-1], np.diff(bounds)) / np.log(10)
            known, others, total, other = (np.zeros(n) for _ in range(4))
            for start, row, words, at in slices:
                row = start + row
                held = at >= 0
                known += np.bincount(row[held], minlength=n)
                total += np.bincount(row[held], logs[at[held]], n)
                rest = held & (at >= SYMBOLS - 2)
                other += np.bincount(row[rest], logs[at[rest]], n)
                others += np.bincount(row[(at < 0) | rest], minlength=n)
                pairs, times = np.unique(row[~held] * len(words.dictionary) + words.indices.to_numpy()[~held], return_counts=True)
                if len(pairs):
                    row, word = np.divmod(pairs, len(words.dictionary))
                    yield pa.RecordBatch.from_arrays([pa.array(docs[row]), words.dictionary.take(pa.array(word)), pa.array(times),
                                                      *[pa.nulls(len(row), t) for t in (*[pa.int64()] * 3, *[pa.float64()] * 3)]], names)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.nulls(n, pa.string()), pa.nulls(n, pa.int64()), pa.array(np.diff(bounds)), pa.array(known.astype(int)),
                 pa.array(others.astype(int)), pa.array(total), pa.array(other), pa.array(scores)], names)

    read = kept(map_batches(texts, run, "doc_id long, word string, times long, tokens long, known long, others long, "
                                        "logs double, other_logs double, score double"), "scores")
    rare = (read.dropna(subset=["word"]).select("doc_id", "word", "times").join(counts, "word", "left").groupBy("doc_id")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare"), F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs")))
    rows = read.filter("word IS NULL").drop("word", "times").join(rare, "doc_id", "left").na.fill(0, ["rare", "rare_logs"])
    end, whole = int(lexicon.texts > 0), float(np.log10(lexicon.tokens + lexicon.types + 1))
    rest = float(np.log10(lexicon.rest_tokens + lexicon.rest_types + 1))
    return rows.select(
        "doc_id", (~training).alias("held_out"), F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.col("rare") + end).alias("n_known"), F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("rare_logs") + float(np.log10(lexicon.texts + 1)) - F.col("tokens") * whole).alias("base_score"),
        (F.col("score") + F.col("other_logs") + F.col("rare_logs") - F.col("others") * rest).alias("score"))
