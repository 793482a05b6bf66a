"""Reference SQL (DuckDB dialect) for the web-log jobs, over views named like the tables.

Used by the tests as an independent statement of what each job returns.
"""

# Distinct raw records split into fields, with typed time, status and response time.
PARSED_RECORDS_CTE = r"""
records AS (
  SELECT DISTINCT log_partition, log_offset, arrival_ts, line FROM weblog_raw
), fielded AS (
  SELECT *, string_split(line, ' ') AS f FROM records
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[2], '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?')
      THEN date_trunc('millisecond', TRY_CAST(
        regexp_replace(
          regexp_replace(
            CASE WHEN regexp_matches(f[2], '(Z|[+-]\d{2}:\d{2})$') THEN f[2] ELSE f[2] || 'Z' END,
            '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-])', '\1:00\2'),
          '(\.\d{6})\d+', '\1')
        AS TIMESTAMPTZ)) END AS t,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS status,
    CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS rt
  FROM fielded
), classified AS (
  SELECT *, CASE WHEN len(f) < 7 THEN 'field_count'
                 WHEN t IS NULL THEN 'bad_timestamp'
                 WHEN status IS NULL THEN 'bad_status'
                 WHEN rt IS NULL THEN 'bad_response_time' END AS reason
  FROM typed
), events AS (
  SELECT log_partition, log_offset, arrival_ts, f[1] AS ip_addr, t AS ts, f[3] AS method, f[4] AS url,
         status AS response_code, rt AS response_time, f[7] AS session_id
  FROM classified WHERE reason IS NULL
)
"""

WEBLOG_EVENTS_SQL = "WITH " + PARSED_RECORDS_CTE + "SELECT * FROM events"

WEBLOG_QUARANTINE_SQL = "WITH " + PARSED_RECORDS_CTE + """
SELECT log_partition, log_offset, arrival_ts, line, reason FROM classified WHERE reason IS NOT NULL"""

WEBLOG_DISTINCT_RECORDS_SQL = """
SELECT DISTINCT log_offset, log_partition, arrival_ts, line FROM weblog_raw"""

AD_REQUESTS_SQL = "WITH " + PARSED_RECORDS_CTE + "SELECT * FROM events WHERE starts_with(url, '/ads')"

ERROR_REQUESTS_SQL = "WITH " + PARSED_RECORDS_CTE + "SELECT * FROM events WHERE response_code >= 400"

LATE_EVENT_ADMISSION_SQL = "WITH " + PARSED_RECORDS_CTE + """
SELECT log_partition, log_offset, ts, arrival_ts,
       epoch_us(arrival_ts) // 1000 - epoch_us(ts) // 1000 AS lag_ms,
       epoch_us(arrival_ts) // 1000000 = epoch_us(ts) // 1000000 AS rate_admitted,
       epoch_us(arrival_ts) // 1000 - epoch_us(ts) // 1000 <= 30000 AS session_admitted
FROM events"""

# Events per whole second, labelled by the end of the second.
_SECOND_RATE = """
SELECT to_timestamp(epoch_us(ts) // 1000000 + 1) AS ts, count(*) AS {name}
FROM events WHERE {predicate} GROUP BY 1"""

REQUEST_RATE_SQL = "WITH " + PARSED_RECORDS_CTE + _SECOND_RATE.format(
    name="request_per_second", predicate="true")
AD_RATE_SQL = "WITH " + PARSED_RECORDS_CTE + _SECOND_RATE.format(
    name="ads_per_second", predicate="starts_with(url, '/ads')")
ERROR_RATE_SQL = "WITH " + PARSED_RECORDS_CTE + _SECOND_RATE.format(
    name="error_per_second", predicate="response_code >= 400")

# Each event is seen by the 30 one-second ticks after its own second.
_TICK_ROWS_CTE = """, seen AS (
  SELECT epoch_us(ts) // 1000000 + unnest(range(1, 31)) AS t, epoch_us(ts) // 1000000 + 1 AS own,
         session_id, url, response_code
  FROM events
), stats AS (
  SELECT to_timestamp(t) AS ts,
         count(DISTINCT session_id) AS active_session,
         count(*) FILTER (WHERE t = own AND starts_with(url, '/ads')) AS ads_per_second,
         count(*) FILTER (WHERE t = own) AS request_per_second,
         count(*) FILTER (WHERE t = own AND response_code >= 400) AS error_per_second
  FROM seen GROUP BY t
)
"""

TRAFFIC_STATS_SQL = "WITH " + PARSED_RECORDS_CTE + _TICK_ROWS_CTE + "SELECT * FROM stats"

ACTIVE_SESSIONS_SQL = "WITH " + PARSED_RECORDS_CTE + _TICK_ROWS_CTE + "SELECT ts, active_session FROM stats"

DASHBOARD_SERIES_SQL = "WITH " + PARSED_RECORDS_CTE + _TICK_ROWS_CTE + """
SELECT epoch(ts)::BIGINT AS time, active_session, ads_per_second, request_per_second, error_per_second
FROM stats ORDER BY time"""

# Hourly ticks with a three-hour timeout: each event is seen by the 3 hourly ticks after its hour.
STATS_HOURLY_SQL = "WITH " + PARSED_RECORDS_CTE + """, seen AS (
  SELECT epoch_us(ts) // 3600000000 + unnest(range(1, 4)) AS t, epoch_us(ts) // 3600000000 + 1 AS own,
         session_id, url, response_code
  FROM events
)
SELECT to_timestamp(t * 3600) AS ts,
       count(DISTINCT session_id) AS active_session,
       count(*) FILTER (WHERE t = own AND starts_with(url, '/ads')) AS ads_per_second,
       count(*) FILTER (WHERE t = own) AS request_per_second,
       count(*) FILTER (WHERE t = own AND response_code >= 400) AS error_per_second
FROM seen GROUP BY t"""

STATS_FILLED_SQL = "WITH " + PARSED_RECORDS_CTE + _TICK_ROWS_CTE + """, spine AS (
  SELECT unnest(range(epoch_us(min(ts)) // 1000000, epoch_us(max(ts)) // 1000000 + 1)) AS s FROM stats
)
SELECT to_timestamp(s) AS ts,
       coalesce(active_session, 0) AS active_session, coalesce(ads_per_second, 0) AS ads_per_second,
       coalesce(request_per_second, 0) AS request_per_second, coalesce(error_per_second, 0) AS error_per_second
FROM spine LEFT JOIN stats ON epoch_us(stats.ts) // 1000000 = spine.s"""

METRICS_UNION_TAGGED_SQL = "WITH " + PARSED_RECORDS_CTE + _TICK_ROWS_CTE + """
SELECT ts, 'active_session' AS metric, active_session AS value FROM stats
UNION ALL SELECT ts, 'ads_per_second', ads_per_second FROM stats WHERE ads_per_second > 0
UNION ALL SELECT ts, 'request_per_second', request_per_second FROM stats WHERE request_per_second > 0
UNION ALL SELECT ts, 'error_per_second', error_per_second FROM stats WHERE error_per_second > 0"""

MERGE_METRICS_WIDE_SQL = TRAFFIC_STATS_SQL

# Processing-time rules with arrival as the clock. For each event the next arrival of its
# session bounds the span in which it is the session's latest-arrived event.
ARRIVAL_TIME_STATS_SQL = "WITH " + PARSED_RECORDS_CTE + """, ev AS (
  SELECT session_id, url, response_code, epoch_us(arrival_ts) AS a, epoch_us(ts) AS t,
         lead(epoch_us(arrival_ts)) OVER (PARTITION BY session_id
             ORDER BY epoch_us(arrival_ts), epoch_us(ts), log_partition, log_offset) AS next_a
  FROM events
), bounds AS (
  SELECT min(a) // 1000000 + 1 AS first_t, max(a) // 1000000 + 31 AS last_t FROM ev
), spans AS (
  SELECT a // 1000000 + 1 AS lo, least(coalesce(next_a, t + 30000000), t + 30000000) // 1000000 AS hi FROM ev
), active AS (
  SELECT t, count(*) AS n FROM (
    SELECT unnest(range(lo, least(hi, (SELECT last_t FROM bounds)) + 1)) AS t FROM spans
    WHERE lo <= least(hi, (SELECT last_t FROM bounds))
  ) GROUP BY t
), rates AS (
  SELECT t // 1000000 + 1 AS t, count(*) AS req,
         count(*) FILTER (WHERE starts_with(url, '/ads')) AS ads,
         count(*) FILTER (WHERE response_code >= 400) AS err
  FROM ev WHERE a // 1000000 = t // 1000000 GROUP BY 1
), spine AS (
  SELECT unnest(range(first_t, last_t + 1)) AS t FROM bounds
)
SELECT to_timestamp(spine.t) AS ts, coalesce(active.n, 0) AS active_session,
       coalesce(rates.ads, 0) AS ads_per_second, coalesce(rates.req, 0) AS request_per_second,
       coalesce(rates.err, 0) AS error_per_second
FROM spine LEFT JOIN active ON active.t = spine.t LEFT JOIN rates ON rates.t = spine.t"""

ARCHIVE_BY_DAY_SQL = """
SELECT DISTINCT strftime(arrival_ts AT TIME ZONE 'UTC', '%y%m%d') AS day, log_partition, log_offset, line
FROM weblog_raw"""

FAN_OUT_SQL = """
SELECT sink, log_partition, log_offset, line
FROM (SELECT DISTINCT log_partition, log_offset, line FROM weblog_raw),
     (VALUES ('archive'), ('relay')) s(sink)"""

TOPIC_PUBLISH_SQL = """
SELECT NULL::VARCHAR AS key, line AS value, 'weblog' AS topic
FROM (SELECT DISTINCT log_partition, log_offset, line FROM weblog_raw)"""
