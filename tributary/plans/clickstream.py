"""Clickstream jobs over the ``weblog_raw`` topic dump: parsing, quarantine,
per-second traffic statistics and the dashboard series.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that maintain tables write them under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import clickstream as C
from tributary.operators import weblog as W
from tributary.session import scratch_path, use_utc
from tributary.sources.parquet import read_table, read_table_stream
from tributary.streaming import clickstream as S
from tributary.streaming.sinks import run_available


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "weblog_raw")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.parse_weblog(_raw(spark, data_dir))


def weblog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events, one per distinct topic record, invalid lines left out."""
    return _events(spark, data_dir)


def weblog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid distinct records with the first rule each breaks, written to their own table."""
    path = scratch_path(spark, "weblog-quarantine")
    W.quarantine(_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def weblog_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic record once, valid or not."""
    return W.dedup_records(_raw(spark, data_dir)).select("log_offset", "log_partition", "arrival_ts", "line")


def ad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events whose URL starts with /ads (case-sensitive prefix)."""
    return W.ad_requests(_events(spark, data_dir))


def error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with a status of 400 or more."""
    return W.error_requests(_events(spark, data_dir))


def late_event_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, its arrival lag and whether the arrival rules admit it to rates and sessions."""
    return W.admission(_events(spark, data_dir))


def request_rate_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second, labelled by the end of the second; idle seconds absent."""
    return C.request_rate(_events(spark, data_dir))


def ad_rate_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad requests per second, labelled by the end of the second."""
    return C.ad_rate(_events(spark, data_dir))


def error_rate_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error responses per second, labelled by the end of the second."""
    return C.error_rate(_events(spark, data_dir))


def traffic_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship statistics as one batch plan.

    Replayed copies are removed and events summed by session and second before
    sessions are brought together (see :func:`C.traffic_stats`).
    """
    valid = W.valid_events(W.classify_records(_raw(spark, data_dir)))
    return C.traffic_stats(valid, dedup_keys=W.RECORD_KEY)


def clickstream_stats_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship statistics per hour, with a three-hour session timeout.

    Same columns as the per-second table; the rates count events per hour.
    """
    valid = W.valid_events(W.classify_records(_raw(spark, data_dir)))
    return C.traffic_stats(valid, "1 hour", "3 hours", dedup_keys=W.RECORD_KEY)


def active_sessions_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions seen in the trailing 30 seconds, for every second that has any."""
    return traffic_stats_batch(spark, data_dir).select("ts", "active_session")


def live_traffic_stats(spark: SparkSession, data_dir: str) -> S.TrafficStatsSink:
    """Runs the streaming job over everything available; its sink reads the tables it keeps."""
    use_utc(spark)
    home = scratch_path(spark, "traffic-stats")
    stream = read_table_stream(spark, data_dir, "weblog_raw")
    sink = S.TrafficStatsSink(home)
    run_available(S.traffic_stats_stream(stream, sink, f"{home}/checkpoint"))
    return sink


def clickstream_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: the log stream upserted into a stats table keyed by second."""
    return live_traffic_stats(spark, data_dir).read_stats(spark)


def clickstream_stats_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-second statistics with idle seconds present as zeros, for gap-free dashboards."""
    return C.fill_ticks(traffic_stats_batch(spark, data_dir))


def clickstream_stats_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics under arrival-time rules; replays are removed inside the session shuffle."""
    valid = W.valid_events(W.classify_records(_raw(spark, data_dir)))
    return C.arrival_time_stats(valid, dedup_keys=W.RECORD_KEY)


def clickstream_dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch seconds and the four metrics in time order, read from the streamed stats table."""
    return C.metric_series(clickstream_traffic_stats(spark, data_dir))


def _metric_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four per-second metric tables, cut from one checkpointed statistics pass.

    Each rate table is the statistics rows where that rate is positive: the
    ticks whose one-second window holds such an event.
    """
    stats = traffic_stats_batch(spark, data_dir).checkpoint()
    return {
        "active_session": stats.select("ts", "active_session"),
        "ads_per_second": stats.filter(F.col("ads_per_second") > 0).select("ts", "ads_per_second"),
        "request_per_second": stats.filter(F.col("request_per_second") > 0).select("ts", "request_per_second"),
        "error_per_second": stats.filter(F.col("error_per_second") > 0).select("ts", "error_per_second"),
    }


def metrics_union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four per-second metrics as one long table of (ts, metric, value) rows."""
    return C.union_tagged(**_metric_frames(spark, data_dir))


def merge_metrics_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged metric rows merged into one wide row per second (largest value, 0 when missing)."""
    return C.merge_metrics(metrics_union_tagged(spark, data_dir))
