"""Periodic runs of words against a search through all periods."""

import random
import re

from tests.llm.rows import documents, frame
from tributary.llm import periods, queries


def runs_of(words):
    """(start, length, period) of every run."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def looping(rng):
    """Words of a small or large vocabulary, mostly with a loop from some place to some other."""
    letters = [str(k) for k in range(rng.choice([1, 2, 3, 60]))]
    words = [rng.choice(letters) for _ in range(rng.choice([0, 1, 5, 6, 9, 40, 150, 700]))]
    if words and rng.random() < 0.8:
        start = rng.randrange(len(words))
        end = rng.randrange(start, len(words)) + 1
        period = 1 + rng.randrange(1 + (end - start) // 4)
        words[start:end] = [words[start + i % period] for i in range(end - start)]
    return words


def test_runs_equal_those_of_a_full_search(spark):
    rng = random.Random(8)
    texts = [rng.choice([" ", "\t \x0b", "\n"]).join(looping(rng)) + rng.choice(["", " ", "\r\n"]) for _ in range(250)]
    rows = documents(12) + [(1000 + k, text) for k, text in enumerate([*texts, "Ab ab " * 9, "é " * 6, "　 " * 7])]
    found = {r.doc_id: r for r in periods.periodic_runs(frame(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        if len(words) > 5000:
            continue  # too long for the full search
        expected = runs_of(words)
        assert [tuple(r) for r in found[doc].runs] == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert found[doc].collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_period_and_one_word_repeated(spark):
    rng = random.Random(2)
    stretch = [str(rng.random()) for _ in range(3000)]
    texts = [" ".join(["x", *stretch * 4, "y"]), "ab " * 100_000]
    long, same = sorted(periods.periodic_runs(frame(spark, list(enumerate(texts)))).collect())
    assert [tuple(r) for r in long.runs] == [(1, 12_000, 3000)] and long.collapsed == " ".join(["x", *stretch, "y"])
    assert [tuple(r) for r in same.runs] == [(0, 100_000, 1)] and same.collapsed == "ab"


def test_digests_name_the_longest_run(spark):
    text = "a b a b a b a b x c c c c c c c c y d d d d d d d d"
    docs = frame(spark, [(1, text), (1, text), (None, ""), (2, None)])
    found = queries.run_digests(docs).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in found if r.doc_id == 1] == [(3, 0, 8, 2, 4000)] * 2
    assert [(r.n_runs, r.start, r.exponent_milli) for r in found if r.doc_id != 1] == [(0, None, None)] * 2
    assert queries.run_digests(docs.limit(0)).count() == 0
