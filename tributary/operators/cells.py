"""A wide-column cell store as an ordinary table of cells.

A cell is ``(row_key, family, qualifier) -> value`` with a ``version``
(write time); rows are sparse. The current state keeps, per cell, the value
of the greatest version, ties broken by the greatest value (code point).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import with_position

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]


def put_cells(stored: DataFrame, puts: DataFrame) -> DataFrame:
    """Merges puts into the stored cells: the newest version of each cell wins.

    Identical repeated puts change nothing and cells that are not put stay as
    they are. ``max(struct(version, value))`` aggregates partially, so a cell
    with many versions costs one row per task before the shuffle.
    """
    merged = stored.select(*CELL_COLUMNS).unionByName(puts.select(*CELL_COLUMNS))
    return (merged.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("_v"))
            .select(*CELL_KEY, F.col("_v.value").alias("value"), F.col("_v.version").alias("version")))


def get_cells(cells: DataFrame, keys: DataFrame | Column, family: str | None = None,
              qualifier: str | None = None) -> DataFrame:
    """The current cells of the requested rows, optionally only one column.

    ``keys`` is either a frame of requested ``row_key`` values (semi-joined)
    or a predicate on ``row_key``; a predicate on the grouping key is pushed
    by Catalyst below the version aggregation into the scan, so only the
    requested rows' puts are read and merged. Restricting to a column hides
    the row's other cells, as a get with a column list does.
    """
    if isinstance(keys, Column):
        found = cells.filter(keys)
    else:
        found = cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")
    if family is not None:
        found = found.filter(F.col("family") == family)
    if qualifier is not None:
        found = found.filter(F.col("qualifier") == qualifier)
    return found


def scan_rows(cells: DataFrame) -> DataFrame:
    """One row per row key with a ``family:qualifier -> value`` map, numbered in key order."""
    rows = cells.groupBy("row_key").agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(":", "family", "qualifier"), F.col("value")))).alias("cells"))
    return with_position(rows, [F.col("row_key").asc()])
