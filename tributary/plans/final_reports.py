"""Live reports that publish every result once: visits that are over, and hourly statements of ad requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.plans.weblog_sql import PARSED_RECORDS_CTE
from tributary.session import scratch_path, use_utc
from tributary.sources.parquet import read_table_stream
from tributary.streaming.final import FinalResults, closed_visits, hourly_statement
from tributary.streaming.sinks import run_available, start
from tributary.streaming.weblog import distinct_records


def publish_all(spark: SparkSession, data_dir: str, results: FinalResults, files_per_batch: int = 1) -> None:
    """Streams the log, whose files were written in order of arrival, and publishes the rest when it has ended."""
    use_utc(spark)
    records = distinct_records(read_table_stream(spark, data_dir, "weblog_raw", max_files_per_trigger=files_per_batch))
    run_available(start(records, results, f"{results.home}/checkpoint"))
    results.finish(spark)


def clickstream_closed_visits(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Every visit once, published as soon as no request can join it; requests that come later are kept apart."""
    visits = closed_visits(scratch_path(spark, "closed-visits"))
    publish_all(spark, data_dir, visits, files_per_batch)
    return visits.read(spark)


def ad_hourly_statement(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Ad requests per hour and url, published once, with requests too late for their hour in a later one."""
    statement = hourly_statement(scratch_path(spark, "ad-statement"))
    publish_all(spark, data_dir, statement, files_per_batch)
    return statement.read(spark)


# Reference SQL (DuckDB).
CLOSED_VISITS_SQL = "WITH " + PARSED_RECORDS_CTE + """, punctual AS (
  SELECT * FROM events WHERE epoch_us(arrival_ts) // 1000 - epoch_us(ts) // 1000 <= 30000
), marked AS (
  SELECT *, CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY session_id ORDER BY ts) <= 30000000 THEN 0 ELSE 1 END AS opens
  FROM punctual
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY session_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked
)
SELECT session_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests,
       count(*) FILTER (starts_with(url, '/ads')) AS ad_requests, count(*) FILTER (response_code >= 400) AS errors
FROM numbered GROUP BY session_id, visit"""

AD_HOURLY_STATEMENT_SQL = "WITH " + PARSED_RECORDS_CTE + """, ads AS (
  SELECT url, epoch_us(ts) // 3600000000 AS own, epoch_us(arrival_ts) AS arrived FROM events WHERE starts_with(url, '/ads')
), placed AS (
  SELECT *, arrived < (own + 1) * 3600000000 + 30000000 AS punctual FROM ads
)
SELECT to_timestamp(CASE WHEN punctual THEN own ELSE arrived // 3600000000 END * 3600) AS hour, url,
       count(*) FILTER (punctual) AS on_time, count(*) FILTER (NOT punctual) AS carried_over
FROM placed GROUP BY 1, 2"""
