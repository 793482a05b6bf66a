"""Catalog tables over files: managed and external tables, overwrite loads and appends.

A managed table owns its files (dropping it deletes them); an external table
only points at a folder (dropping it keeps the files). Tables live in a
database whose location the caller chooses, normally under the session's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def ddl(schema: T.StructType) -> str:
    """Column list of ``CREATE TABLE`` for a declared schema."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _options(options: dict[str, str]) -> str:
    if not options:
        return ""
    body = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
    return f" OPTIONS ({body})"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def managed_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "csv",
                  options: dict[str, str] | None = None) -> None:
    """A table that owns its files, stored under its database's location."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt}{_options(options or {})}")


def external_table(spark: SparkSession, name: str, schema: T.StructType, path: str, fmt: str = "csv",
                   options: dict[str, str] | None = None) -> None:
    """A table over existing files at ``path``; dropping it leaves the files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt}{_options(options or {})} "
              f"LOCATION '{path}'")


def load_overwrite(df: DataFrame, table: str) -> None:
    """Replaces the table's contents with ``df`` (columns matched by position)."""
    df.write.insertInto(table, overwrite=True)


def append_rows(df: DataFrame, table: str, fmt: str = "parquet") -> None:
    """Appends rows, creating the table with ``df``'s columns when absent."""
    df.write.mode("append").format(fmt).saveAsTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Runs ``sql`` with each keyword frame (batch or streaming) visible under its name.

    Schema-qualified catalog tables (``db.table``) can be used alongside.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
