"""Word counts over lines of text: whole-table, sorted, classified and windowed.

Counting is ``explode`` + ``groupBy(word).count()``: Spark aggregates partially
before the shuffle (the combiner), so a very frequent word costs one row per
task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.tokens import is_special, tokenize
from tributary.operators.ordering import with_position


def tokens(lines: DataFrame, column: str = "line", mode: str = "whitespace", *keep: str) -> DataFrame:
    """One row per token occurrence, column ``word``."""
    return lines.select(*keep, F.explode(tokenize(F.col(column), mode)).alias("word"))


def word_count(lines: DataFrame, column: str = "line", mode: str = "whitespace") -> DataFrame:
    """``(word, count)`` for each distinct token."""
    return tokens(lines, column, mode).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def token_classes(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row: occurrences of plain tokens and of special ones."""
    special = is_special(F.col("word"))
    return tokens(lines, column).agg(F.count_if(~special).alias("plain"), F.count_if(special).alias("special"))


def class_totals(counts: DataFrame) -> DataFrame:
    """What :func:`token_classes` gives, from word counts; zeros if there are none."""
    special = is_special(F.col("word"))

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0)).cast("long")

    return counts.agg(total(~special).alias("plain"), total(special).alias("special"))


def sort_counts(counts: DataFrame, descending: bool = False) -> DataFrame:
    """``(count, word, position)`` ordered by count, then word (code point order)."""
    count_order = F.col("count").desc() if descending else F.col("count").asc()
    return with_position(counts.select("count", "word"), [count_order, F.col("word").asc()])


def ranked_counts(counts: DataFrame) -> DataFrame:
    """``(word, count, rank)``: most frequent first, ties by word."""
    return with_position(counts.select("word", "count"),
                         [F.col("count").desc(), F.col("word").asc()], name="rank")


def windowed_word_count(lines: DataFrame, time_column: str, size: str, slide: str | None = None,
                        column: str = "line", mode: str = "space_nonempty") -> DataFrame:
    """``(window_start, window_end, word, count)`` over event-time windows.

    Windows start at multiples of ``slide`` (or ``size``) since the epoch.
    Works on batch and streaming frames alike.
    """
    window = F.window(F.col(time_column), size, slide) if slide else F.window(F.col(time_column), size)
    return (lines.select(window.alias("w"), F.explode(tokenize(F.col(column), mode)).alias("word"))
            .groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))
