"""Text, delimited and CSV files: readers, writers and header handling.

Writers go through Spark's file sinks, so each task writes its own part file
in parallel; ``single_file=True`` is the opt-in exception that funnels the
final, already-sorted rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: How delimited fields are written and read: quoted where needed, so that separators, quotes and line breaks stay; spaces
#: kept; an empty string quoted, which tells it from a null, of which nothing is written.
FIELD_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: A line break may stand in a field, so a file is read by one task; writers therefore start a new file after so many rows.
#: While reading, a field of which nothing is written passes as U+FFFF, which is no character and so differs from any value.
READ_OPTIONS = FIELD_OPTIONS | {"multiLine": "true", "nullValue": "\uffff"}
WRITE_OPTIONS = FIELD_OPTIONS | {"maxRecordsPerFile": "1000000"}


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """One row per text line, column ``value``."""
    return spark.read.text(list(paths))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = False, null_value: str | None = None) -> DataFrame:
    """Positional delimited records typed by ``schema``; fields are quoted CSV-style."""
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header)
              .options(**READ_OPTIONS).option("mode", "FAILFAST"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header line; declared types, or inferred ones at the cost of an extra scan."""
    reader = spark.read.option("header", True).options(**READ_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_key_values(spark: SparkSession, path: str, sep: str = "\t",
                    key: str = "key", value: str = "value") -> DataFrame:
    """Splits each line at the first separator; a line without one gives an empty value."""
    parts = F.split(F.col("value"), sep, 2)
    return spark.read.text(path).select(F.get(parts, 0).alias(key),
                                        F.coalesce(F.get(parts, 1), F.lit("")).alias(value))


def drop_headers(lines: DataFrame, marker: str, column: str = "value", sep: str | None = ",") -> DataFrame:
    """Drops every header line, recognised by its first field (or the whole line if ``sep`` is None)."""
    first = F.substring_index(F.col(column), sep, 1) if sep else F.col(column)
    return lines.filter(first != marker)


def one_file(df: DataFrame, single_file: bool) -> DataFrame:
    """The frame in one partition (keeping its order) when ``single_file``, else unchanged."""
    return df.coalesce(1) if single_file else df


def write_delimited(df: DataFrame, path: str, sep: str = "\t", single_file: bool = False,
                    null_value: str | None = None, header: bool = False, mode: str = "errorifexists") -> None:
    """Delimited text that :func:`read_delimited` reads back unchanged.

    Rows keep the frame's order: an ``orderBy`` upstream yields part files in
    key order, and ``single_file`` keeps that order within one file.
    """
    writer = (one_file(df, single_file).write.mode(mode).option("sep", sep).option("header", header)
              .options(**WRITE_OPTIONS))
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)


def write_lines(df: DataFrame, path: str, columns: list[str | Column], sep: str = "\t",
                single_file: bool = False, mode: str = "errorifexists") -> None:
    """Plain text lines of the columns joined by ``sep`` (no quoting)."""
    line = F.concat_ws(sep, *(F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                              for c in columns))
    one_file(df.select(line.alias("value")), single_file).write.mode(mode).text(path)


def read_line_stream(spark: SparkSession, path: str | None = None, host: str | None = None,
                     port: int | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded lines (column ``value``) from new files in a folder, or from a socket.

    The file source reads whole new files, so a growing log must be rolled
    into new files to be picked up; the socket source is for trials only (it
    cannot replay after a failure).
    """
    if path is not None:
        reader = spark.readStream.format("text")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.load(path)
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
