"""Relational databases over JDBC: imports, range-split parallel imports, exports, upserts.

Imports push work into the database: a query (joins included) runs there
and only its result crosses the wire. A split import first asks the
database for the key bounds, then reads ``n`` key ranges in parallel, one
task each. The ranges are half-open and the outer ones unbounded, so no row
is lost or read twice at a boundary, and null keys go to the first range.

The same range predicates drive a catalog-table source (``url=None``),
where ``sql`` runs on Spark over registered tables or views.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def import_table(spark: SparkSession, table: str, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """All rows of a database table (or of a catalog table when ``url`` is None)."""
    if url is None:
        return spark.table(table)
    return _reader(spark, url, properties).option("dbtable", table).load()


def import_query(spark: SparkSession, sql: str, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """The result of ``sql`` evaluated by the database (or by Spark when ``url`` is None)."""
    if url is None:
        return spark.sql(sql)
    return _reader(spark, url, properties).option("query", sql).load()


def range_starts(spark: SparkSession, sql: str, column: str, n: int, url: str | None = None,
                 properties: dict[str, str] | None = None) -> list:
    """Values of ``column`` that cut the query's rows into ``n`` ranges of about equal size, found where the data lives."""
    if url is None:
        shares = ", ".join(str(k / n) for k in range(1, n)) or "0.5"
        row = spark.sql(f"SELECT percentile_approx({column}, array({shares}), 100000) AS starts FROM ({sql}) q").first()
        return sorted(set(row["starts"] or []))
    tiles = (f"SELECT min({column}) AS first FROM (SELECT {column}, ntile({n}) OVER (ORDER BY {column}) AS tile "
             f"FROM ({sql}) q WHERE {column} IS NOT NULL) t WHERE tile > 1 GROUP BY tile")
    return sorted({row[0] for row in import_query(spark, tiles, url, properties).collect()})


def range_predicates(column: str, starts: list) -> list[str]:
    """Disjoint predicates, one more than ``starts``, that cover every value of ``column`` (and null) exactly once."""
    if not starts:
        return [f"{column} IS NOT NULL OR {column} IS NULL"]
    return [f"{column} < {starts[0]} OR {column} IS NULL",
            *(f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts, starts[1:])), f"{column} >= {starts[-1]}"]


def import_split(spark: SparkSession, sql: str, split_by: str, n: int, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel import of ``sql`` split into ``n`` ranges of the number ``split_by``, about equal in rows however its values lie.

    With a database, each range is one partition of the JDBC read (the
    database evaluates each range query). Without one, each range is a
    filtered read of the catalog query, pushed down to its files.
    """
    if n < 1:
        raise ValueError("need at least one range")
    predicates = range_predicates(split_by, range_starts(spark, sql, split_by, n, url, properties) if n > 1 else [])
    if url is not None:
        props = dict(properties or {})
        return spark.read.jdbc(url, f"({sql}) q", predicates=predicates, properties=props)
    parts = [spark.sql(f"SELECT * FROM ({sql}) q WHERE {p}") for p in predicates]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                 batch_size: int = 200, mode: str = "append") -> None:
    """Appends rows to a database table in batches from every task in parallel."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def dialect_of(url: str) -> str:
    """``mysql`` for databases that replace rows by key instead of merging, else ``ansi``."""
    return "mysql" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else "ansi"


def replace_into(table: str, columns: list[str]) -> str:
    """The start of MySQL's statement that puts whole rows in place of those with the same key."""
    return f"REPLACE INTO {table} ({', '.join(columns)})"


def replace_statement(table: str, time: str, numbers: list[str]) -> Column:
    """MySQL's statement that puts a row, keyed by its ``time`` in whole seconds of UTC, in place of an older one."""
    values = [F.concat(F.lit("'"), F.date_format(time, "yyyy-MM-dd HH:mm:ss"), F.lit("'")), *map(F.col, numbers)]
    return F.concat(F.lit(replace_into(table, [time, *numbers]) + " values ("), F.concat_ws(", ", *values), F.lit(")"))


def run_statements(statements: DataFrame, url: str, properties: dict[str, str] | None = None, batch_size: int = 200, retries: int = 5) -> None:
    """Runs the statements of the first column in the database, ``batch_size`` at a time, each batch up to ``retries`` times.

    They pass through the calling process one batch after the other: for tables whose size follows time, like
    statistics per second, not the traffic. Statements must bear being run again.
    """
    rows = (row[0] for row in statements.toLocalIterator())
    while batch := list(islice(rows, batch_size)):
        _retried(statements.sparkSession, url, properties, ["SET time_zone = '+00:00'", *batch], retries)


def _retried(spark: SparkSession, url: str, properties: dict[str, str] | None, statements: list[str], retries: int) -> None:
    """Runs statements over one connection, and all of them anew over another if one fails."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    last = None
    for _ in range(retries):
        connection = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            batch = connection.createStatement()
            for statement in statements:
                batch.addBatch(statement)
            batch.executeBatch()
            return
        except Exception as error:
            last = error
        finally:
            connection.close()
    raise last


def merge_statement(table: str, staging: str, keys: list[str], columns: list[str], dialect: str = "ansi") -> str:
    """The statement that replaces rows of ``table`` by key from ``staging``."""
    if dialect == "mysql":
        return f"{replace_into(table, columns)} SELECT {', '.join(columns)} FROM {staging}"
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    values = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})")


def upsert(df: DataFrame, url: str, table: str, keys: list[str], properties: dict[str, str] | None = None,
           dialect: str | None = None, batch_size: int = 200, retries: int = 5) -> None:
    """Replaces rows by primary key: executors load a staging table in parallel,
    then one statement (retried up to ``retries`` times) moves them into place, in the
    database's own dialect unless ``dialect`` names one.
    Replaying the same rows leaves the table unchanged."""
    staging = f"{table}_staging"
    export_table(df, url, staging, properties, batch_size, mode="overwrite")
    statement = merge_statement(table, staging, keys, df.columns, dialect or dialect_of(url))
    _retried(df.sparkSession, url, properties, [statement], retries)
