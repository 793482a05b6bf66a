"""Visits within sessions, and response times by page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions import ticks
from tributary.operators.pages import page_of
from tributary.operators.weblog import is_ad_request, is_error


def visits(events: DataFrame, timeout: str | int = "30 seconds", part: str | int = "10 minutes") -> DataFrame:
    """Splits each session's events into visits at pauses longer than ``timeout``.

    ``events`` holds each record once. A session is cut into parts of time that are numbered on their own, so
    one that holds much of the log is spread over many tasks; only a summary of each part is put in order by session.
    """
    timeout_us, part_us = (1000 * ticks.parse_duration_ms(x) for x in (timeout, part))
    at = F.unix_micros("ts")
    rows = events.select("session_id", ticks.floor_div(at, part_us).alias("part"), at.alias("at"), "log_partition", "log_offset", "url",
                         is_ad_request(F.col("url")).cast("long").alias("ads"), is_error(F.col("response_code")).cast("long").alias("errors"))
    in_part = Window.partitionBy("session_id", "part").orderBy("at", "log_partition", "log_offset")
    paused = F.when(F.col("at") - F.lag("at").over(in_part) > timeout_us, 1).otherwise(0)
    place = F.struct("at", "log_partition", "log_offset", "url")
    pieces = (rows.withColumn("paused", paused)
              .withColumn("piece", F.sum("paused").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("session_id", "part", "piece")
              .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("requests"),
                   F.sum("ads").alias("ads"), F.sum("errors").alias("errors")).checkpoint())

    by_part = Window.partitionBy("session_id").orderBy("part")
    parts = pieces.groupBy("session_id", "part").agg(
        F.min("first.at").alias("begins"), F.max("last.at").alias("ends"), F.max("piece").alias("pauses"))
    opens = F.when(F.col("begins") - F.lag("ends").over(by_part) <= timeout_us, 0).otherwise(1)
    upto = F.sum(F.col("opens") + F.col("pauses")).over(by_part.rowsBetween(Window.unboundedPreceding, 0))
    parts = parts.withColumn("opens", opens).select("session_id", "part", (upto - F.col("pauses")).alias("before"))
    return (pieces.join(parts, ["session_id", "part"])
            .groupBy("session_id", (F.col("before") + F.col("piece")).alias("visit_no"))
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"),
                 F.sum("ads").alias("ad_requests"), F.sum("errors").alias("errors"))
            .select("session_id", "visit_no", F.timestamp_micros("first.at").alias("started_at"),
                    F.timestamp_micros("last.at").alias("ended_at"), "requests", "ad_requests", "errors",
                    F.col("first.url").alias("entry_url"), F.col("last.url").alias("exit_url")))


def response_report(events: DataFrame, interval: str | int = "1 hour") -> DataFrame:
    """Requests, errors, median and 95th percentile of the response time by interval and page.

    A page is the URL without query and fragment. The percentiles are values that occur. Equal response times are
    counted before they are put in order, so a page that holds much of the log costs a row per distinct time.
    """
    start = ticks.bucket_start(ticks.epoch_millis(F.col("ts")), ticks.parse_duration_ms(interval))
    times = events.groupBy(ticks.millis_to_ts(start).alias("hour"), page_of(F.col("url")).alias("page"), "response_time").agg(
        F.count("*").alias("n"), F.sum(is_error(F.col("response_code")).cast("long")).alias("errors"))
    group = Window.partitionBy("hour", "page")
    upto = F.sum("n").over(group.orderBy("response_time").rowsBetween(Window.unboundedPreceding, 0))
    ranked = times.withColumn("upto", upto).withColumn("total", F.sum("n").over(group))

    def percentile(p: int):
        return F.min(F.when(F.col("upto") * 100 >= F.col("total") * p, F.col("response_time")))

    return ranked.groupBy("hour", "page").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("errors"),
        percentile(50).alias("median_response_time"), percentile(95).alias("p95_response_time"))
