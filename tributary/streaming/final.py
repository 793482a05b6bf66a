"""Results that are given out once: held back while anything can still change them, then published for good.

The clock of such a job is the latest time in its records: that of arrival for log records, which a topic delivers in
that order, that of receipt for lines of text. Partial
results wait in a table of their own until the clock says that no further record can belong to them. Each
micro-batch reads what the one before it held back and writes its own, so a batch that is run again after a failure
does the same work on the same input and replaces what it had written: nothing is published twice or lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import ticks
from tributary.operators import weblog as W
from tributary.operators.text import windowed_word_count
from tributary.sources import paths
from tributary.streaming.sinks import overwrite_partitions

EVENT_SCHEMA = ("log_partition int, log_offset long, arrival_ts timestamp, ip_addr string, ts timestamp, method string, "
                "url string, response_code int, response_time int, session_id string")
#: The batch number under which the results stand that are published because the input has ended.
AT_THE_END = 2**31 - 1


class FinalResults:
    """``foreachBatch`` target for a stream of distinct records.

    ``parse`` gives the columns of ``events``, among them ``arrival_ts``, the record's place in time, and a ``reason``
    where a record is invalid. Results have the columns of ``schema``. ``partial`` turns valid events into partial results and ``combine`` merges partial results into fewer; it may be
    applied in any grouping. Events have a column ``taken_in``: their arrival in epoch milliseconds, or the clock
    before the batch if that is later, so that an event out of order never changes what has been published.
    ``settled`` says of a partial result, given the clock, that it is final.
    """

    def __init__(self, home: str, schema: str, partial: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
                 settled: Callable[[Column], Column], late: Callable[[], Column] | None = None,
                 parse: Callable[[DataFrame], DataFrame] = W.classify_records, events: str = EVENT_SCHEMA):
        self.home, self.schema, self.partial, self.combine, self.settled = home, schema, partial, combine, settled
        self.late, self.parse, self.events = late, parse, events
        self.published_path, self.late_path = f"{home}/published", f"{home}/late"

    def _clock(self, spark: SparkSession, before: int) -> tuple[int, int | None]:
        """The last batch before ``before`` and the clock after it."""
        if not paths.exists(spark, f"{self.home}/clock"):
            return -1, None
        rows = spark.read.schema("batch long, clock long").parquet(f"{self.home}/clock/*").filter(F.col("batch") < before).collect()
        return max((tuple(r) for r in rows), default=(-1, None))

    def _held(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        return spark.read.parquet(f"{self.home}/held/{batch_id % 2}") if batch_id >= 0 else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last, clock = self._clock(spark, batch_id)
        arrival = ticks.epoch_millis(F.col("arrival_ts"))
        columns = [c.split()[0] for c in self.events.split(",")]
        newest = Observation()  # of all records, also of invalid ones
        records = self.parse(batch).withColumn("taken_in", F.greatest(arrival, F.lit(clock).cast("long"))).observe(newest, F.max("taken_in").alias("clock"))
        events = records.filter("reason IS NULL").select(*columns, "taken_in")
        if self.late:
            kept = events.withColumn("is_late", self.late()).persist()
            rows = self.partial(kept.filter("NOT is_late"))
        else:  # nothing else is needed of the batch
            kept = rows = self.partial(events).persist()
        try:
            kept.count()  # the one time that the batch is worked out
            clock = clock if newest.get["clock"] is None else newest.get["clock"]
            if self.late:
                overwrite_partitions(kept.filter("is_late").select(*columns, F.lit(batch_id).alias("batch_id")), self.late_path, "batch_id")
            held = self._held(spark, last)
            results = self.combine(rows if held is None else rows.unionByName(held)).persist()
            try:
                final = F.coalesce(self.settled(F.lit(clock).cast("long")), F.lit(False))
                self._publish(results.filter(final), batch_id)
                results.filter(~final).write.mode("overwrite").parquet(f"{self.home}/held/{batch_id % 2}")
            finally:
                results.unpersist()
        finally:
            kept.unpersist()
        row = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(clock).cast("long").alias("clock"))
        row.write.mode("overwrite").parquet(f"{self.home}/clock/{batch_id % 2}")

    def _publish(self, results: DataFrame, batch_id: int) -> None:
        overwrite_partitions(results.withColumn("batch_id", F.lit(batch_id)), self.published_path, "batch_id")

    def finish(self, spark: SparkSession) -> None:
        """Publishes what is still held back. To be called when the input has ended for good; calling it again changes nothing."""
        held = self._held(spark, self._clock(spark, AT_THE_END)[0])
        if held is not None:
            self._publish(held, AT_THE_END)

    def read(self, spark: SparkSession) -> DataFrame:
        """What has been published so far."""
        return self._table(spark, self.published_path, self.schema)

    def read_late(self, spark: SparkSession) -> DataFrame:
        """Valid records that came too late for any result, each once."""
        return self._table(spark, self.late_path, self.events)

    @staticmethod
    def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
        if not paths.exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, batch_id int").parquet(path).drop("batch_id")


def closed_visits(home: str, timeout: str | int = "30 seconds", lateness: str | int = "30 seconds",
                  part: str | int = "10 minutes") -> FinalResults:
    """Visits (session_id, started_at, ended_at, requests, ad_requests, errors), each published when it is over for certain.

    A pause longer than ``timeout`` ends a visit. Events that arrive more than ``lateness`` after their time are late. A session's
    events are first joined within parts of time, so a session with much of the log is spread over many tasks.
    """
    timeout_ms, lateness_ms, part_ms = map(ticks.parse_duration_ms, (timeout, lateness, part))
    ts = ticks.epoch_millis(F.col("ts"))

    def partial(events: DataFrame) -> DataFrame:
        return events.select("session_id", F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"), F.lit(1).cast("long").alias("requests"),
                             W.is_ad_request(F.col("url")).cast("long").alias("ad_requests"),
                             W.is_error(F.col("response_code")).cast("long").alias("errors"))

    def joined(visits: DataFrame, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("started_at", "ended_at")
        before = ticks.epoch_millis(F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        opens = F.when(ticks.epoch_millis(F.col("started_at")) - before <= timeout_ms, 0).otherwise(1)
        return (visits.withColumn("opens", opens)
                .withColumn("visit", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*by, "visit")
                .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                     *(F.sum(c).alias(c) for c in ("requests", "ad_requests", "errors"))).drop("visit"))

    def combine(visits: DataFrame) -> DataFrame:
        parts = visits.withColumn("part", ticks.floor_div(ticks.epoch_millis(F.col("started_at")), part_ms))
        return joined(joined(parts, "session_id", "part").drop("part"), "session_id")

    return FinalResults(
        home, "session_id string, started_at timestamp, ended_at timestamp, requests long, ad_requests long, errors long", partial, combine,
        # whatever arrives from now on is at most `lateness` old, and joins the visit only within `timeout`
        settled=lambda clock: clock - lateness_ms - ticks.epoch_millis(F.col("ended_at")) > timeout_ms,
        late=lambda: F.col("taken_in") - ts > lateness_ms)


def hourly_statement(home: str, grace: str | int = "30 seconds", period: str | int = "1 hour") -> FinalResults:
    """Ad requests (hour, url, on_time, carried_over), each hour published once, ``grace`` after its end.

    A request that arrives before then counts for the hour of its own time, any other for the hour in which it arrives.
    """
    grace_ms, period_ms = map(ticks.parse_duration_ms, (grace, period))

    def partial(events: DataFrame) -> DataFrame:
        own = ticks.bucket_start(ticks.epoch_millis(F.col("ts")), period_ms)
        on_time = F.col("taken_in") < own + period_ms + grace_ms
        hour = F.when(on_time, own).otherwise(ticks.bucket_start(F.col("taken_in"), period_ms))
        return W.ad_requests(events).select(ticks.millis_to_ts(hour).alias("hour"), "url", on_time.cast("long").alias("on_time"),
                                            (~on_time).cast("long").alias("carried_over"))

    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("hour", "url").agg(F.sum("on_time").alias("on_time"), F.sum("carried_over").alias("carried_over"))

    return FinalResults(home, "hour timestamp, url string, on_time long, carried_over long", partial, combine,
                        settled=lambda clock: clock >= ticks.epoch_millis(F.col("hour")) + period_ms + grace_ms)


def final_windows(home: str, size: str = "5 seconds", lateness: str | int = "10 minutes", mode: str = "space_trim_end") -> FinalResults:
    """Word counts (window_start, window_end, word, count) of lines, each window published once, ``lateness`` after its end.

    Lines have the columns received_at and line. One that comes when its window has been published is late.
    """
    lateness_ms = ticks.parse_duration_ms(lateness)

    def closes(end: Column) -> Column:
        return ticks.epoch_millis(end) + lateness_ms

    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))

    return FinalResults(
        home, "window_start timestamp, window_end timestamp, word string, count long",
        lambda lines: windowed_word_count(lines, "arrival_ts", size, mode=mode), combine,
        settled=lambda clock: clock >= closes(F.col("window_end")),
        late=lambda: F.col("taken_in") >= closes(F.window("arrival_ts", size)["end"]),
        parse=lambda lines: lines.select(F.col("received_at").alias("arrival_ts"), "line", F.lit(None).cast("string").alias("reason")),
        events="arrival_ts timestamp, line string")
