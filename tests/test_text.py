"""Tokenizers, word counts, token classes, sorting and positions."""

from pyspark.sql import functions as F

from tributary.functions.tokens import tokenize
from tributary.operators import text as X
from tributary.operators.ordering import with_position


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def tokens_of(spark, text, mode):
    return lines(spark, [text]).select(tokenize(F.col("line"), mode).alias("t")).first()["t"]


def test_four_tokenizers(spark):
    assert tokens_of(spark, " A  b ", "whitespace") == ["a", "b"]
    assert tokens_of(spark, " A  b ", "space") == ["", "A", "", "b", ""]
    assert tokens_of(spark, " A  b ", "space_nonempty") == ["A", "b"]
    assert tokens_of(spark, " A  b ", "space_trim_end") == ["", "A", "", "b"]
    assert tokens_of(spark, "   ", "space_trim_end") == []
    assert tokens_of(spark, "", "space_trim_end") == [""]
    assert tokens_of(spark, "", "space") == [""]
    assert tokens_of(spark, "a\tb\nc\rd\fe", "whitespace") == ["a", "b", "c", "d", "e"]
    assert tokens_of(spark, "ÉCOLE Paan!", "whitespace") == ["école", "paan!"]


def test_word_count_expected_values(spark):
    got = {r.word: r["count"] for r in X.word_count(lines(spark, ["dog dog cat cat owl cat"])).collect()}
    assert got == {"cat": 3, "dog": 2, "owl": 1}


def test_token_classes(spark):
    df = lines(spark, ["'dog' 'cat' dog cat !!", "café", "dog dog cat"])
    row = X.token_classes(df).first()
    assert (row.plain, row.special) == (5, 4)
    assert X.class_totals(X.word_count(df)).first() == row
    assert tuple(X.class_totals(X.word_count(lines(spark, ["", " "]))).first()) == (0, 0)


def test_words_are_lowered_character_by_character(spark):
    got = {r.word: r["count"] for r in X.word_count(lines(spark, ["ΟΔΟΣ οδοσ İ i"])).collect()}
    assert got == {"οδοσ": 2, "i": 2}


def test_space_counts_law(spark):
    texts = [" A  b ", "", "x\ty z", "A"]
    counts = X.word_count(lines(spark, texts), mode="space")
    assert counts.agg(F.sum("count")).first()[0] == sum(t.count(" ") for t in texts) + len(texts)


def test_sorted_counts_and_ranks(spark):
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1), ("é", 1), ("Z", 3)], "word string, count long")
    asc = [(r["count"], r.word, r.position) for r in X.sort_counts(counts).orderBy("position").collect()]
    assert asc == [(1, "c", 1), (1, "é", 2), (2, "a", 3), (2, "b", 4), (3, "Z", 5)]
    desc = [r.word for r in X.sort_counts(counts, descending=True).orderBy("position").collect()]
    assert desc == ["Z", "a", "b", "c", "é"]
    ranked = {r.word: r["rank"] for r in X.ranked_counts(counts).collect()}
    assert ranked == {"Z": 1, "a": 2, "b": 3, "c": 4, "é": 5}


def test_positions_match_a_sorted_list_over_many_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id"))
    positioned = with_position(df.repartition(13), [F.col("k").desc(), F.col("id").asc()], num_partitions=11)
    got = [(r.k, r.id) for r in positioned.orderBy("position").collect()]
    assert got == sorted(((r.k, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [r.position for r in positioned.orderBy("position").collect()] == list(range(1, 5001))


def test_windows(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 2, 0, 0, 7, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(t0, "a b"), (t0, "a")], "received_at timestamp, line string")
    sliding = X.windowed_word_count(df, "received_at", "10 seconds", "5 seconds")
    assert sliding.agg(F.sum("count")).first()[0] == 2 * 3
    tumbling = {(r.word, r["count"]) for r in X.windowed_word_count(df, "received_at", "5 seconds",
                                                                     mode="space_trim_end").collect()}
    assert tumbling == {("a", 2), ("b", 1)}
