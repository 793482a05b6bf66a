"""The live clickstream job: log topic -> parsed events -> per-second stats table.

The stats table is keyed by tick and partitioned by epoch hour. Each
micro-batch

1. drops replayed copies of records, whenever they were first delivered;
2. quarantines invalid lines into their own table;
3. reduces its valid events to (session, second) rows and appends them to a
   ``session_buckets`` table partitioned by (hour, batch_id);
4. recomputes the stats of the tick hours the batch touched (found from the
   partition folders it wrote) from the bucket rows of those hours and the
   hour before, and overwrites just those stats partitions.

Every write replaces whole partitions named by the batch id or by hour, so a
re-run batch after a failure writes the same files again: the table after
restarts, replays or reordered arrival equals the batch result. Late events
of any age are counted, because a batch recomputes whichever hours its
events fall in. Work per batch is proportional to the hours it touches.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions import ticks
from tributary.operators import clickstream as C
from tributary.operators import weblog as W
from tributary.sources import jdbc, paths
from tributary.streaming.sinks import overwrite_partitions
from tributary.streaming.weblog import distinct_records

HOUR_MS = 3_600_000

log = logging.getLogger(__name__)


class TrafficStatsSink:
    """``foreachBatch`` target that maintains the stats, bucket and quarantine tables."""

    def __init__(self, home: str, interval: str | int = "1 second", timeout: str | int = "30 seconds",
                 partition_ms: int = HOUR_MS, jdbc_url: str | None = None, jdbc_table: str = "stats",
                 jdbc_properties: dict[str, str] | None = None):
        self.interval_ms = ticks.parse_duration_ms(interval)
        self.timeout_ms = ticks.parse_duration_ms(timeout)
        if self.timeout_ms > partition_ms:
            raise ValueError("the session timeout must not exceed the stats partition span")
        self.partition_ms = partition_ms
        self.stats_path = f"{home}/stats"
        self.buckets_path = f"{home}/session_buckets"
        self.quarantine_path = f"{home}/quarantine"
        self.jdbc = (jdbc_url, jdbc_table, jdbc_properties) if jdbc_url else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = (W.classify_records(batch)
                      .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
                      .persist())
        try:
            rejected = W.invalid_records(classified)
            overwrite_partitions(rejected.withColumn("batch_id", F.lit(batch_id)), self.quarantine_path, "batch_id")
            if paths.exists(spark, f"{self.quarantine_path}/batch_id={batch_id}"):
                log.warning("batch %d: invalid log records quarantined in %s", batch_id, self.quarantine_path)
            buckets = (C.session_buckets(W.valid_events(classified), self.interval_ms)
                       .withColumn("hour", F.floor(F.col("bucket") / self.partition_ms))
                       .withColumn("batch_id", F.lit(batch_id)))
            overwrite_partitions(buckets.repartition("hour", F.pmod(F.xxhash64("session_id"), F.lit(8))), self.buckets_path, "hour", "batch_id")
            written = paths.glob(spark, f"{self.buckets_path}/hour=*/batch_id={batch_id}")
            hours = {int(p.rsplit("/hour=", 1)[1].split("/", 1)[0]) for p in written}
            # ticks of an hour's intervals end in that hour or, within the timeout, the next one
            touched = sorted(hours | {h + 1 for h in hours})
            if touched:
                self._refresh(spark, touched)
        finally:
            classified.unpersist()

    def _refresh(self, spark: SparkSession, hours: list[int]) -> None:
        needed = sorted({h for hour in hours for h in (hour - 1, hour)})
        rows = spark.read.parquet(self.buckets_path).filter(F.col("hour").isin(needed))
        stats = C.stats_from_buckets(rows, self.interval_ms, self.timeout_ms)
        stats = (stats.withColumn("hour", F.floor(ticks.epoch_millis(F.col("ts")) / self.partition_ms))
                 .filter(F.col("hour").isin(hours)))
        overwrite_partitions(stats.repartition("hour"), self.stats_path, "hour")
        if self.jdbc:
            # the refreshed hours replace their rows in the database table, keyed by ts
            url, table, props = self.jdbc
            refreshed = spark.read.parquet(self.stats_path).filter(F.col("hour").isin(hours))
            if jdbc.dialect_of(url) == "mysql":
                jdbc.run_statements(refreshed.select(jdbc.replace_statement(table, "ts", C.METRICS)), url, props)
            else:
                jdbc.upsert(refreshed.select(*C.STATS_COLUMNS), url, table, ["ts"], props)

    def read_stats(self, spark: SparkSession) -> DataFrame:
        if not paths.exists(spark, self.stats_path):
            return spark.createDataFrame([], "ts timestamp, active_session bigint, ads_per_second bigint, "
                                             "request_per_second bigint, error_per_second bigint")
        return spark.read.parquet(self.stats_path).select(*C.STATS_COLUMNS)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        schema = "log_partition int, log_offset long, arrival_ts timestamp, line string, reason string"
        if not paths.exists(spark, self.quarantine_path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema + ", batch_id int").parquet(self.quarantine_path).drop("batch_id")


def traffic_stats_stream(raw_stream: DataFrame, sink: TrafficStatsSink, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Starts the stats job; ``trigger`` defaults to processing everything available.

    A backlog is best taken in bounded micro-batches (``maxFilesPerTrigger`` on
    a file source, ``maxOffsetsPerTrigger`` on a topic), so each batch caches
    and rewrites only a slice of hours. Neither the order of delivery nor
    lateness is limited.
    """
    writer = distinct_records(raw_stream).writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


