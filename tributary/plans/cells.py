"""Cell-store jobs over ``profile_cells`` puts: current state, gets, scans and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cells as C
from tributary.operators.history import as_of
from tributary.session import scratch_path
from tributary.sources.cell_store import CellStore
from tributary.sources.parquet import PROFILE_CELLS, read_table

# The rows a get asks for: row keys ending in this digit.
REQUESTED_KEY_SUFFIX = "7"
# The column a restricted get asks for.
REQUESTED_FAMILY, REQUESTED_QUALIFIER = "pref", "lang"
# Rows that are looked up in the stored table: those written to last.
RECENT_ROWS = 20
# A day in milliseconds, the slice in which a row's history is put in order.
DAY_MS = 86_400_000
# Puts from this version on (2026-02-01 UTC, in milliseconds) are the later batch.
LATER_VERSION = 1_769_904_000_000


def merge_report(store: CellStore, puts: DataFrame) -> DataFrame:
    """Merges ``puts`` into the stored cells and returns every cell put, with its value and version before and after."""
    stored = store.get(puts).select(*C.CELL_KEY, F.col("value").alias("old_value"), F.col("version").alias("old_version"))
    before = puts.select(*C.CELL_KEY).distinct().join(stored, C.CELL_KEY, "left").checkpoint()
    return before.join(store.put(puts), C.CELL_KEY)


def current_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's current cells: the newest version of each cell over all puts."""
    return C.put_cells(spark.createDataFrame([], PROFILE_CELLS), read_table(spark, data_dir, "profile_cells"))


def cells_put_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges all puts into a cell table (created on first use) and returns its current state."""
    return CellStore(spark, scratch_path(spark, "profile-cells")).put(read_table(spark, data_dir, "profile_cells"))


def cells_merge_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the earlier puts, merges the later ones, and returns every cell that these wrote."""
    puts, store = read_table(spark, data_dir, "profile_cells"), CellStore(spark, scratch_path(spark, "merged-cells"))
    store.put(puts.filter(F.col("version") < LATER_VERSION))
    return merge_report(store, puts.filter(F.col("version") >= LATER_VERSION))


def cells_recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cells of the rows written to last, read by key from the cell table."""
    puts, store = read_table(spark, data_dir, "profile_cells"), CellStore(spark, scratch_path(spark, "recent-cells"))
    store.put(puts)
    recent = puts.groupBy("row_key").agg(F.max("version").alias("written")).orderBy(F.desc("written"), "row_key").limit(RECENT_ROWS)
    return store.get(recent)


def stat_history_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statistic ever stored with the language that the user had set at that time."""
    puts = read_table(spark, data_dir, "profile_cells")
    stats = puts.filter(F.col("family") == "stat").select("row_key", "qualifier", "version", "value").distinct()
    languages = C.get_cells(puts, F.lit(True), "pref", "lang").select("row_key", "version", F.col("value").alias("language"))
    return as_of(stats, languages, "row_key", "version", "language", DAY_MS).withColumnRenamed("language_at", "language_version")


def _requested_keys():
    return F.col("row_key").endswith(REQUESTED_KEY_SUFFIX)


def cells_get_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current cells of the requested rows (row keys ending in 7)."""
    return C.get_cells(current_cells(spark, data_dir), _requested_keys()).select(*C.CELL_COLUMNS)


def cells_get_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested rows restricted to the pref:lang column; other cells stay hidden."""
    return (C.get_cells(current_cells(spark, data_dir), _requested_keys(), REQUESTED_FAMILY, REQUESTED_QUALIFIER)
            .select("row_key", "value", "version"))


def cells_scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row in key order with a map of its current cells and its position."""
    return C.scan_rows(current_cells(spark, data_dir)).select("row_key", "cells", "position")


# Reference SQL (DuckDB) for the cell jobs.
CURRENT_CELLS_CTE = """
current AS (
  SELECT row_key, family, qualifier,
         arg_max(value, (version, value COLLATE "C")) AS value, max(version) AS version
  FROM profile_cells GROUP BY row_key, family, qualifier
)
"""

CELLS_PUT_LATEST_SQL = "WITH " + CURRENT_CELLS_CTE + "SELECT * FROM current"

CELLS_GET_ROWS_SQL = "WITH " + CURRENT_CELLS_CTE + "SELECT * FROM current WHERE suffix(row_key, '7')"

CELLS_GET_COLUMNS_SQL = "WITH " + CURRENT_CELLS_CTE + """
SELECT row_key, value, version FROM current
WHERE suffix(row_key, '7') AND family = 'pref' AND qualifier = 'lang'"""

CELLS_SCAN_ROWS_SQL = "WITH " + CURRENT_CELLS_CTE + """
SELECT row_key, map_from_entries(list((family || ':' || qualifier, value))) AS cells,
       row_number() OVER (ORDER BY row_key COLLATE "C") AS position
FROM current GROUP BY row_key"""

CELLS_MERGE_PUTS_SQL = """
SELECT row_key, family, qualifier,
       arg_max(value, (version, value COLLATE "C")) FILTER (version < 1769904000000) AS old_value,
       max(version) FILTER (version < 1769904000000) AS old_version,
       arg_max(value, (version, value COLLATE "C")) AS value, max(version) AS version
FROM profile_cells GROUP BY row_key, family, qualifier HAVING max(version) >= 1769904000000"""

CELLS_RECENT_ROWS_SQL = "WITH " + CURRENT_CELLS_CTE + """
SELECT * FROM current WHERE row_key IN (
  SELECT row_key FROM profile_cells GROUP BY row_key ORDER BY max(version) DESC, row_key COLLATE "C" LIMIT 20)"""

STAT_HISTORY_BY_LANGUAGE_SQL = """
WITH stats AS (
  SELECT DISTINCT row_key, qualifier, version, value FROM profile_cells WHERE family = 'stat'
), languages AS (
  SELECT row_key, version, max(value COLLATE "C") AS language FROM profile_cells
  WHERE family = 'pref' AND qualifier = 'lang' GROUP BY row_key, version
)
SELECT s.*, l.language, l.version AS language_version
FROM stats s ASOF LEFT JOIN languages l ON s.row_key = l.row_key AND s.version >= l.version"""
