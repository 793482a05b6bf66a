"""Word-count jobs over ``text_lines``: whole-table counts written as
tab-separated text, sorted re-reads of those files, token classes, and the
streaming running, sliding, tumbling and per-batch counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import text as X
from tributary.session import scratch_path, use_utc
from tributary.sources import files
from tributary.sources.parquet import read_table, read_table_stream
from tributary.streaming import text as S
from tributary.streaming import sinks
from tributary.streaming.final import final_windows

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "text_lines")


def write_word_counts(counts: DataFrame, path: str) -> None:
    """``word<TAB>count`` lines; whitespace tokens never hold a tab, so no quoting is needed."""
    files.write_lines(counts, path, ["word", "count"])


def read_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(word, count)`` from tab-separated files, split at the first tab."""
    kv = files.read_key_values(spark, path, "\t", "word", "count")
    return kv.select("word", F.col("count").try_cast("long").alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens and their counts, saved as tab-separated text."""
    out = scratch_path(spark, "word-count")
    write_word_counts(X.word_count(_lines(spark, data_dir)), out)
    return read_word_counts(spark, out)


def word_count_with_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts saved as text; plain and special token totals are job metrics.

    The totals are added up from the saved counts, logged, and saved as one
    JSON record beside them, in ``<output>-metrics``.
    """
    out = scratch_path(spark, "word-count-counters")
    write_word_counts(X.word_count(_lines(spark, data_dir)), out)
    totals = X.class_totals(read_word_counts(spark, out)).first()
    log.info("token classes: plain=%s special=%s", totals.plain, totals.special)
    spark.createDataFrame([totals]).coalesce(1).write.json(f"{out}-metrics")
    return read_word_counts(spark, out)


def token_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of plain and special token occurrences over all lines."""
    return X.token_classes(_lines(spark, data_dir))


def _sorted_word_count(spark: SparkSession, data_dir: str, descending: bool) -> DataFrame:
    counts_path = scratch_path(spark, "word-count")
    write_word_counts(X.word_count(_lines(spark, data_dir)), counts_path)
    ordered = X.sort_counts(read_word_counts(spark, counts_path), descending)
    files.write_lines(ordered.orderBy("position"), scratch_path(spark, "sorted-word-count"), ["count", "word"])
    return ordered


def sorted_word_count_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts re-read from their text files, numbered by count ascending, then word."""
    return _sorted_word_count(spark, data_dir, descending=False)


def sorted_word_count_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts re-read from their text files, numbered by count descending, then word."""
    return _sorted_word_count(spark, data_dir, descending=True)


def space_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive single-space tokens, empty ones kept, ranked and saved as text."""
    ranked = X.ranked_counts(X.word_count(_lines(spark, data_dir), mode="space"))
    files.write_delimited(ranked.orderBy("rank"), scratch_path(spark, "space-word-count"), sep="\t")
    return ranked


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative single-space word counts over the line stream; the last complete result."""
    use_utc(spark)
    sink = S.running_word_count(read_table_stream(spark, data_dir, "text_lines"),
                                scratch_path(spark, "running-word-count"))
    return sink.read(spark).select("word", "count")


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 10-second windows sliding every 5 seconds, every line counted however late."""
    use_utc(spark)
    return S.windowed_counts(read_table_stream(spark, data_dir, "text_lines"),
                             scratch_path(spark, "sliding-word-count"), "received_at",
                             "10 seconds", "5 seconds", mode="space_nonempty")


def tumbling_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 5-second tumbling windows (trailing spaces trimmed), every line counted."""
    use_utc(spark)
    return S.windowed_counts(read_table_stream(spark, data_dir, "text_lines"),
                             scratch_path(spark, "tumbling-word-count"), "received_at",
                             "5 seconds", mode="space_trim_end")


def tumbling_word_count_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in 5-second windows, each published once; ``late`` counts the words of lines that came when it had been."""
    use_utc(spark)
    windows = final_windows(scratch_path(spark, "final-word-count"))
    sinks.run_available(sinks.start(read_table_stream(spark, data_dir, "text_lines"), windows, f"{windows.home}/checkpoint"))
    windows.finish(spark)
    zero, late = F.lit(0).cast("long"), X.windowed_word_count(windows.read_late(spark), "arrival_ts", "5 seconds", mode="space_trim_end")
    both = windows.read(spark).withColumn("late", zero).unionByName(late.select("*", F.col("count").alias("late")).withColumn("count", zero))
    return both.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"), F.sum("late").alias("late"))


# The ten-second count as a SQL statement over the stream registered as a view.
TUMBLING_10S_STATEMENT = """
SELECT window.start AS window_start, window.end AS window_end, word, count(*) AS count
FROM (SELECT window(received_at, '10 seconds') AS window,
             explode(CASE WHEN line = '' THEN array('')
                          WHEN rtrim(line) = '' THEN array()
                          ELSE split(rtrim(line), ' ', -1) END) AS word
      FROM {view})
GROUP BY window, word
"""


def tumbling_word_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second tumbling counts stated in SQL over each micro-batch."""
    use_utc(spark)
    home = scratch_path(spark, "tumbling-word-count-10s")

    def counts(batch: DataFrame) -> DataFrame:
        view = "text_lines_batch"
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(TUMBLING_10S_STATEMENT.format(view=view))

    sink = sinks.BatchPartitionSink(f"{home}/partials", counts)
    sinks.run_available(sinks.start(read_table_stream(spark, data_dir, "text_lines"), sink, f"{home}/checkpoint"))
    return S.merge_partials(spark, sink)


def micro_batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each micro-batch of the line stream alone."""
    use_utc(spark)
    return S.micro_batch_word_count(read_table_stream(spark, data_dir, "text_lines"),
                                    scratch_path(spark, "micro-batch-word-count"))


# Reference SQL (DuckDB) for the text jobs.
WHITESPACE_TOKENS_CTE = r"""
tokens AS (
  SELECT unnest(regexp_split_to_array(lower(line), '[ \t\n\r\f]+')) AS word FROM text_lines
), words AS (SELECT word FROM tokens WHERE word <> '')
"""

WORD_COUNT_SQL = "WITH " + WHITESPACE_TOKENS_CTE + "SELECT word, count(*) AS count FROM words GROUP BY word"

TOKEN_CLASSES_SQL = "WITH " + WHITESPACE_TOKENS_CTE + """
SELECT count(*) FILTER (WHERE NOT regexp_matches(word, '[^A-Za-z0-9]')) AS plain,
       count(*) FILTER (WHERE regexp_matches(word, '[^A-Za-z0-9]')) AS special FROM words"""

SORTED_WORD_COUNT_ASCENDING_SQL = "WITH " + WHITESPACE_TOKENS_CTE + """, c AS (
  SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT count, word, row_number() OVER (ORDER BY count ASC, word COLLATE "C" ASC) AS position FROM c"""

SORTED_WORD_COUNT_DESCENDING_SQL = "WITH " + WHITESPACE_TOKENS_CTE + """, c AS (
  SELECT word, count(*) AS count FROM words GROUP BY word)
SELECT count, word, row_number() OVER (ORDER BY count DESC, word COLLATE "C" ASC) AS position FROM c"""

SPACE_WORD_COUNT_SQL = """
WITH c AS (SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines)
           GROUP BY word)
SELECT word, count, row_number() OVER (ORDER BY count DESC, word COLLATE "C" ASC) AS rank FROM c"""

RUNNING_WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) GROUP BY word"""

SLIDING_WORD_COUNT_SQL = """
WITH t AS (
  SELECT epoch_us(received_at) AS us, unnest(string_split(line, ' ')) AS word FROM text_lines
), w AS (
  SELECT us - us % 5000000 - unnest([0, 5000000]) AS s, word FROM t WHERE word <> ''
)
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp((s + 10000000) // 1000000) AS window_end,
       word, count(*) AS count
FROM w GROUP BY s, word"""

_TRIM_END_TOKENS = """
WITH t AS (
  SELECT epoch_us(received_at) AS us,
         unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines
)"""

TUMBLING_WORD_COUNT_SQL = _TRIM_END_TOKENS + """
SELECT to_timestamp((us - us % 5000000) // 1000000) AS window_start,
       to_timestamp((us - us % 5000000 + 5000000) // 1000000) AS window_end, word, count(*) AS count
FROM t GROUP BY 1, 2, word"""

# Holds where the lines are delivered at once, so that none is late.
TUMBLING_WORD_COUNT_FINAL_SQL = "SELECT *, 0 AS late FROM (" + TUMBLING_WORD_COUNT_SQL + ")"

TUMBLING_WORD_COUNT_10S_SQL = _TRIM_END_TOKENS + """
SELECT to_timestamp((us - us % 10000000) // 1000000) AS window_start,
       to_timestamp((us - us % 10000000 + 10000000) // 1000000) AS window_end, word, count(*) AS count
FROM t GROUP BY 1, 2, word"""
