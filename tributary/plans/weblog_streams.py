"""Streaming jobs over the ``weblog_raw`` topic dump: archive, fan-out, relays,
typed inserts, resumable consumption and arrival stamps.

Each job streams the table's files, runs until everything available is
processed, and returns what its sinks hold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import weblog as W
from tributary.session import scratch_path, use_utc
from tributary.sources import catalog, topics
from tributary.sources.parquet import read_table, read_table_stream
from tributary.streaming import weblog as S
from tributary.streaming.sinks import BatchPartitionSink, run_available, start, stop_after_batch

TOPIC = "weblog"


def _stream(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    use_utc(spark)
    return read_table_stream(spark, data_dir, "weblog_raw", **options)


def weblog_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered line archived as text under its arrival day; returns the manifest."""
    sink = S.archive_by_day(_stream(spark, data_dir), scratch_path(spark, "weblog-archive"))
    return sink.read_manifest(spark)


def weblog_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct record copied to an archive folder and a relay topic by two independent streams."""
    home = scratch_path(spark, "weblog-fan-out")
    for query in S.fan_out(_stream(spark, data_dir), home).values():
        run_available(query)
    archive = spark.read.parquet(f"{home}/archive").select(F.lit("archive").alias("sink"), "*")
    relay = topics.read_topic(spark, TOPIC, folder=f"{home}/topics", stream=False)
    key = F.split(F.col("key"), ":")
    relayed = relay.select(F.lit("relay").alias("sink"), F.get(key, 0).cast("int").alias("log_partition"),
                           F.get(key, 1).cast("long").alias("log_offset"), F.col("value").alias("line"))
    return archive.unionByName(relayed)


def weblog_relay_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines relayed through a topic as JSON string values, then landed in a sink table."""
    home = scratch_path(spark, "weblog-relay")
    records = S.distinct_records(_stream(spark, data_dir))
    out = records.select(F.concat_ws(":", "log_partition", "log_offset").alias("key"),
                         S.relay_value().alias("value"))
    run_available(topics.publish_stream(out, TOPIC, f"{home}/checkpoints/publish", folder=f"{home}/topics"))
    relayed = topics.read_topic(spark, TOPIC, folder=f"{home}/topics")
    key = F.split(F.col("key"), ":")
    landed = relayed.select(F.get(key, 0).cast("int").alias("log_partition"),
                            F.get(key, 1).cast("long").alias("log_offset"), "value")
    run_available(landed.writeStream.format("parquet").option("checkpointLocation", f"{home}/checkpoints/sink")
                  .trigger(availableNow=True).start(f"{home}/sink"))
    return spark.read.parquet(f"{home}/sink")


def weblog_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw line published once, without a key, in arrival order.

    A topic keeps order only within a partition, and each task publishes its
    own slice, so sorting within tasks by arrival is enough; a global sort
    would move every record once more for no gain.
    """
    home = scratch_path(spark, "weblog-publish")
    records = W.dedup_records(read_table(spark, data_dir, "weblog_raw"))
    ordered = (records.sortWithinPartitions("arrival_ts", "log_partition", "log_offset")
               .select(F.col("line").alias("value")))
    topics.publish(ordered, TOPIC, folder=f"{home}/topics")
    return topics.read_topic(spark, TOPIC, folder=f"{home}/topics", stream=False).select("key", "value", "topic")


def weblog_typed_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events inserted continuously into a typed table created like the stream."""
    home = scratch_path(spark, "weblog-typed-insert")
    database = f"tributary_{uuid.uuid4().hex[:12]}"
    catalog.create_database(spark, database, f"{home}/warehouse")
    table = f"{database}.weblog_events"
    events = W.valid_events(W.classify_records(S.distinct_records(_stream(spark, data_dir))))
    run_available(S.typed_insert(events, table, f"{home}/checkpoint"))
    return spark.table(table)


def topic_consume_resume(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consumes the topic from its earliest record, stops after a micro-batch, and resumes from the checkpoint.

    Returns each consumed record once with the micro-batch that took it in.
    A batch that the stop cut short is run again and replaces what it had written.
    """
    home = scratch_path(spark, "topic-consume")
    sink = BatchPartitionSink(f"{home}/consumed")
    records = S.distinct_records(_stream(spark, data_dir, max_files_per_trigger=files_per_batch))
    stop_after_batch(start(records, sink, f"{home}/checkpoint", {"processingTime": "0 seconds"}))
    run_available(start(records, sink, f"{home}/checkpoint"))
    return sink.read(spark, "log_offset long, log_partition int, arrival_ts timestamp, line string")


def stamp_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with ``ingest_ts``, the processing time of the micro-batch that took them in."""
    home = scratch_path(spark, "stamp-arrival")
    stamped = S.stamp_arrival(_stream(spark, data_dir))
    sink = BatchPartitionSink(f"{home}/stamped")
    run_available(start(stamped, sink, f"{home}/checkpoint"))
    return sink.read(spark, "log_offset long, log_partition int, arrival_ts timestamp, line string, "
                            "ingest_ts timestamp").drop("batch_id")
