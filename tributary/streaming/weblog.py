"""Streaming jobs over the raw log topic: archiving, fan-out, relays, typed inserts.

Every job reads the raw records as a stream and drops replayed copies by
their record key, however late or out of order they are delivered. The state
that this takes is one key (partition and offset) for each record, kept in
the checkpoint and on the executors' disks. Each sink keeps its own checkpoint,
so sinks progress and restart independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary import session
from tributary.functions import ticks
from tributary.operators import weblog as W
from tributary.sources import catalog, topics
from tributary.streaming.sinks import overwrite_partitions, run_available

ROLL_RECORDS = 10_000
ROLL_INTERVAL = "600 seconds"


def stamp_arrival(stream: DataFrame, column: str = "ingest_ts") -> DataFrame:
    """Adds the processing time at which each record was taken in.

    ``current_timestamp()`` is fixed per micro-batch, so all records of a
    batch share one stamp.
    """
    return stream.withColumn(column, F.current_timestamp())


def distinct_records(raw_stream: DataFrame) -> DataFrame:
    """Each topic record once, over all batches and restarts of a job. The keys of past records lie on disk."""
    session.keep_state_on_disk(raw_stream.sparkSession)
    return raw_stream.dropDuplicates(W.RECORD_KEY)


def arrival_day(ts_column: str = "arrival_ts"):
    """``yyMMdd`` of the UTC arrival date (for example 260302)."""
    return F.date_format(ticks.utc_date(F.col(ts_column)), "yyMMdd")


class DayArchive:
    """``foreachBatch`` sink: lines as text under ``day=<yyMMdd>/batch_id=<n>/``.

    Files roll at ``max_records`` lines; the trigger interval (600 s in
    production) bounds their age. A manifest table records which record went
    to which day. Both are written by partition overwrite, so a re-run batch
    replaces its own files and no line is archived twice.
    """

    def __init__(self, home: str, max_records: int = ROLL_RECORDS):
        self.archive_path = f"{home}/archive"
        self.manifest_path = f"{home}/manifest"
        self.max_records = max_records

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = (batch.select(arrival_day().alias("day"), "log_partition", "log_offset", "line")
                .withColumn("batch_id", F.lit(batch_id)).persist())
        try:
            (rows.select("line", "day", "batch_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", self.max_records)
             .partitionBy("day", "batch_id").text(self.archive_path))
            overwrite_partitions(rows, self.manifest_path, "day", "batch_id")
        finally:
            rows.unpersist()

    def read_manifest(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema("day string, log_partition int, log_offset long, line string, batch_id int")
                .parquet(self.manifest_path).select("day", "log_partition", "log_offset", "line"))

    def read_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("value string, day string, batch_id int").text(self.archive_path)


def archive_by_day(raw_stream: DataFrame, home: str, trigger: dict | None = None,
                   max_records: int = ROLL_RECORDS) -> DayArchive:
    """Runs the day archive until the stream has no more data (or forever with a processing-time trigger)."""
    sink = DayArchive(home, max_records)
    query = (distinct_records(raw_stream).writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{home}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    run_available(query)
    return sink


def relay_value(line_column: str = "line"):
    """The line as a JSON string literal (quotes, backslashes and control characters escaped)."""
    return F.to_json(F.col(line_column).cast("variant"))


def fan_out(raw_stream: DataFrame, home: str, servers: str | None = None,
            trigger: dict | None = None) -> dict[str, StreamingQuery]:
    """Copies each distinct record to an archive folder and a relay topic.

    Two independent streaming queries with one checkpoint each: a stalled
    sink does not hold back the other, and each restarts where it stopped.
    """
    records = distinct_records(raw_stream)
    trig = trigger or {"availableNow": True}
    archive = (records.select("log_partition", "log_offset", "line").writeStream.format("parquet")
               .option("checkpointLocation", f"{home}/checkpoints/archive").trigger(**trig)
               .start(f"{home}/archive"))
    relay = topics.publish_stream(
        records.select(F.concat_ws(":", "log_partition", "log_offset").alias("key"), F.col("line").alias("value")),
        "weblog", f"{home}/checkpoints/relay", servers=servers, folder=f"{home}/topics", trigger=trig)
    return {"archive": archive, "relay": relay}


def typed_insert(events_stream: DataFrame, table: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Appends parsed events to ``table``, created like the stream's schema.

    An existing table whose column names or types differ from the stream's
    makes the job fail before any row is written.
    """
    spark = events_stream.sparkSession
    create_like(spark, table, events_stream.schema)
    check_schema(spark.table(table).schema, events_stream.schema, table)
    return (events_stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).toTable(table))


def check_schema(sink, source, table: str) -> None:
    """Raises unless ``source`` has exactly the sink's column names and types, in order."""
    expected = [(f.name, f.dataType.simpleString()) for f in sink.fields]
    actual = [(f.name, f.dataType.simpleString()) for f in source.fields]
    if expected != actual:
        raise TypeError(f"stream schema {actual} does not match table {table} {expected}")


def create_like(spark: SparkSession, table: str, like, location: str | None = None) -> None:
    """Creates ``table`` with the columns of a schema when absent."""
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({catalog.ddl(like)}) USING parquet{clause}")
