"""Documents made up for the tests, odd ones among them."""

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = ["an", "other", "word", "Of", "text", "with", "some", "länge", "and", "more", "than", "that", "42", "it's", "x,"]


def documents(n: int = 120, seed: int = 5) -> list[tuple[int, str | None]]:
    """Random texts, shared passages, copies with few or many edits, repeated lines, empty, null and very long ones."""
    rng = random.Random(seed)

    def prose(size: int) -> str:
        return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", str(rng.randrange(90))]) for _ in range(size))

    passages, texts = [prose(40) for _ in range(4)], []
    for k in range(n):
        kind = k % 6
        if kind < 3 or not texts:
            text = prose(rng.randrange(1, 120)) + (rng.choice(passages) + prose(9) if kind else "")
        else:
            words = rng.choice(texts).split(" ")
            for _ in range(0 if kind == 3 else rng.randrange(1, 5)):
                words[rng.randrange(len(words))] = "edited"
            text = " ".join(words)
        texts.append(text)
    odd = [None, "", " \n\t ", "a", "ab" * 90, "line again\n" * 30, "　日本語 \x1c\x85  x ", "word " * 9000, "A b C"]
    return [(3 * k - 50, text) for k, text in enumerate(texts + odd)]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The documents with columns whose names clash with those that the operators make."""
    columns = "doc_id long, text string, ids string, spans string, sequence_id string, component long, next string, range int"
    return spark.createDataFrame([(*row, None, "s", "t", 1, None, 2) for row in rows], columns).repartition(3)
