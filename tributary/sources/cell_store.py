"""A stored table of cells that is read by row key without touching the rest.

Cells lie in parts by a hash of their row key, sorted by it, and each file has a Bloom filter of its keys. So a get
opens only the parts of the rows asked for, and skips the blocks that can't hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cells as C
from tributary.sources import paths, tables

#: Cells in a part, about, when the table is created, and the fewest parts.
PART_CELLS, LEAST_PARTS = 5_000_000, 16
STORED = "row_key string, family string, qualifier string, value string, version long, part int"
#: Keys up to this number are looked up by value, more by a join.
FEW_KEYS = 1000


class CellStore:
    """The cell table at ``path``: the newest version of every cell put."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _parts(self) -> int | None:
        """The number of parts, fixed when the table was created; it stands in the name of their folder."""
        found = paths.glob(self.spark, f"{self.path}/of=*")
        return int(found[0].rsplit("=", 1)[1]) if found else None

    @staticmethod
    def _part(parts: int) -> Column:
        return F.pmod(F.xxhash64("row_key"), F.lit(parts)).cast("int")

    def put(self, puts: DataFrame) -> DataFrame:
        """Merges ``puts`` into the table, created when absent, and returns its cells. Only parts with a put row are written anew."""
        parts = self._parts() or max(LEAST_PARTS, puts.count() // PART_CELLS)
        stored = tables.upsert(self.spark, f"{self.path}/of={parts}", puts.select(*C.CELL_COLUMNS), C.CELL_KEY, ["version", "value"],
                               "part", self._part(parts), lookup="row_key")
        return stored.select(*C.CELL_COLUMNS)

    def read(self) -> DataFrame:
        """All cells."""
        return self._stored(self._parts()).select(*C.CELL_COLUMNS)

    def _stored(self, parts: int | None) -> DataFrame:
        if parts is None:
            raise ValueError(f"there is no cell table at {self.path}")
        return self.spark.read.schema(STORED).parquet(f"{self.path}/of={parts}")

    def get(self, keys: DataFrame, family: str | None = None, qualifier: str | None = None) -> DataFrame:
        """The cells of the rows in ``keys`` (column row_key), optionally of one column only."""
        parts = self._parts()
        stored = self._stored(parts)
        wanted = keys.select("row_key", self._part(parts).alias("part")).distinct()
        few = wanted.limit(FEW_KEYS + 1).collect()
        if len(few) <= FEW_KEYS:
            found = stored.filter(F.col("part").isin(*{r.part for r in few}) & F.col("row_key").isin(*{r.row_key for r in few}))
        else:
            found = stored.join(wanted, ["part", "row_key"], "left_semi")
        return C.get_cells(found, F.lit(True), family, qualifier).select(*C.CELL_COLUMNS)
