"""Declared schemas of the input tables and their batch and stream readers.

Every table is read with its declared schema, so a changed file fails loudly
instead of being silently re-inferred, and Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tributary.sources import paths

WEBLOG_RAW = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

MOVIE_TITLES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.LongType()),
])

EMPLOYEES = T.StructType([
    T.StructField("emp_no", T.LongType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("hire_date", T.DateType()),
    T.StructField("dept_no", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("dept_no", T.StringType()),
    T.StructField("dept_name", T.StringType()),
])

PROFILE_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

PRICE_QUOTES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

NATION = T.StructType([
    T.StructField("n_nationkey", T.IntegerType()),
    T.StructField("n_name", T.StringType()),
    T.StructField("n_regionkey", T.IntegerType()),
])

SUPPLIER = T.StructType([
    T.StructField("s_suppkey", T.LongType()),
    T.StructField("s_nationkey", T.IntegerType()),
])

ORDERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
])

LINEITEM = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_suppkey", T.LongType()),
    T.StructField("l_extendedprice", T.DoubleType()),
    T.StructField("l_discount", T.DoubleType()),
    T.StructField("l_shipdate", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "weblog_raw": WEBLOG_RAW,
    "movie_titles": MOVIE_TITLES,
    "movie_ratings": MOVIE_RATINGS,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "profile_cells": PROFILE_CELLS,
    "price_quotes": PRICE_QUOTES,
    "text_lines": TEXT_LINES,
    "customer": CUSTOMER,
    "nation": NATION,
    "supplier": SUPPLIER,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


#: Files that a micro-batch takes at most.
FILES_PER_BATCH = 200


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The same table as an unbounded stream of its files.

    A micro-batch takes at most ``max_files_per_trigger`` files, so a backlog
    of any size is worked off in batches that fit the cluster.

    A table is either a folder of part files, which the file source watches
    directly, or a single ``<name>.parquet`` file, in which case the source
    watches the containing folder and picks the table's file by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    if paths.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
