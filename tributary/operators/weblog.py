"""Typed web events from raw topic records, with replay removal and quarantine.

A raw record is ``(log_offset, log_partition, arrival_ts, line)``. A topic
re-delivers runs of records after restarts; such copies share
``(log_partition, log_offset)`` and are identical, so that pair is the record
key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import ticks
from tributary.functions import weblog as W

RECORD_KEY = ["log_partition", "log_offset"]

EVENT_COLUMNS = [
    "log_partition", "log_offset", "arrival_ts", "ip_addr", "ts", "method", "url",
    "response_code", "response_time", "session_id",
]

# Checks in the order they are applied; a record is quarantined with the first it fails.
REASON_FIELD_COUNT = "field_count"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_STATUS = "bad_status"
REASON_BAD_RESPONSE_TIME = "bad_response_time"


def dedup_records(raw: DataFrame) -> DataFrame:
    """One row per topic record: replayed copies collapse into one.

    Copies share ``(log_partition, log_offset)`` and are identical rows, so a
    whole-row ``distinct`` removes them; it plans as a hash aggregation,
    where keeping one row per key with ``first()`` over string columns
    would need a sort-based one.
    """
    return raw.distinct()


def classify_records(raw: DataFrame) -> DataFrame:
    """Raw records plus the parsed event columns and ``reason`` (null when valid).

    Narrow (no shuffle): every column is a built-in expression over ``line``,
    in one projection, so shared parts (the field split, the time parse) are
    computed once per line.
    """
    fields = W.split_fields(F.col("line"))
    ts = W.parse_instant(W.field(fields, W.TS_FIELD))
    status = W.parse_int(W.field(fields, W.STATUS_FIELD))
    response_time = W.parse_int(W.field(fields, W.RESPONSE_TIME_FIELD))
    reason = (
        F.when(F.size(fields) < W.MIN_FIELDS, F.lit(REASON_FIELD_COUNT))
        .when(ts.isNull(), F.lit(REASON_BAD_TIMESTAMP))
        .when(status.isNull(), F.lit(REASON_BAD_STATUS))
        .when(response_time.isNull(), F.lit(REASON_BAD_RESPONSE_TIME))
    )
    return raw.select(
        "log_partition", "log_offset", "arrival_ts", "line",
        W.field(fields, W.IP_FIELD).alias("ip_addr"),
        W.truncate_to_millis(ts).alias("ts"),
        W.field(fields, W.METHOD_FIELD).alias("method"),
        W.field(fields, W.URL_FIELD).alias("url"),
        status.alias("response_code"),
        response_time.alias("response_time"),
        W.field(fields, W.SESSION_FIELD).alias("session_id"),
        reason.alias("reason"),
    )


def keep_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows meeting ``condition``, selected by a generator instead of a filter.

    A filter would be pushed below the projection that computes its inputs
    and evaluate the parsing twice; a one-or-zero element ``inline`` keeps
    the parse in a single evaluation.
    """
    row = F.array(F.struct(*columns))
    return df.select(F.inline(F.filter(row, lambda _: condition)))


def valid_events(classified: DataFrame) -> DataFrame:
    return keep_where(classified, F.col("reason").isNull(), EVENT_COLUMNS)


def invalid_records(classified: DataFrame) -> DataFrame:
    return keep_where(classified, F.col("reason").isNotNull(),
                      ["log_partition", "log_offset", "arrival_ts", "line", "reason"])


def parse_weblog(raw: DataFrame, on_error: str = "drop", dedup: bool = True) -> DataFrame:
    """Typed events, one per distinct record.

    ``on_error``: ``"drop"`` leaves invalid records out, ``"keep"`` keeps them
    with null fields and their ``reason``, ``"fail"`` makes the job fail on the
    first invalid record. Lines are parsed before copies are removed, so the
    shuffle moves only the rows and columns that are asked for.
    """
    once = dedup_records if dedup else lambda events: events
    classified = classify_records(raw)
    if on_error == "drop":
        return once(valid_events(classified))
    if on_error == "keep":
        return once(classified.select(*EVENT_COLUMNS, "reason"))
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("invalid log record: "), F.col("reason"),
                                         F.lit(" at partition "), F.col("log_partition").cast("string"),
                                         F.lit(" offset "), F.col("log_offset").cast("string")))
        checked = F.when(F.col("reason").isNotNull(), failure).otherwise(F.col("ts"))
        return once(classified.withColumn("ts", checked).select(*EVENT_COLUMNS))
    raise ValueError(f"on_error must be drop, keep or fail, not {on_error!r}")


def quarantine(raw: DataFrame, dedup: bool = True) -> DataFrame:
    """Every distinct invalid record with the first rule it breaks."""
    invalid = invalid_records(classify_records(raw))
    return dedup_records(invalid) if dedup else invalid


def is_ad_request(url: Column, prefix: str = "/ads") -> Column:
    """Case-sensitive plain prefix: '/adsense/unit' matches, '/x/ads' does not."""
    return url.startswith(prefix)


def is_error(response_code: Column, min_code: int = 400) -> Column:
    return response_code >= min_code


def ad_requests(events: DataFrame, prefix: str = "/ads") -> DataFrame:
    return events.filter(is_ad_request(F.col("url"), prefix))


def error_requests(events: DataFrame, min_code: int = 400) -> DataFrame:
    return events.filter(is_error(F.col("response_code"), min_code))


def _admission_marks(session_timeout_ms: int) -> dict[str, Column]:
    arrival_ms = ticks.epoch_millis(F.col("arrival_ts"))
    ts_ms = ticks.epoch_millis(F.col("ts"))
    lag = arrival_ms - ts_ms
    same_second = (ticks.floor_div(arrival_ms, ticks.MILLIS_PER_SECOND)
                   == ticks.floor_div(ts_ms, ticks.MILLIS_PER_SECOND))
    return {"lag_ms": lag, "rate_admitted": same_second, "session_admitted": lag <= session_timeout_ms}


def admission(events: DataFrame, session_timeout_ms: int = 30_000) -> DataFrame:
    """Whether the processing-time rules admit each event.

    Rates admit an event only if it arrives within its own whole second;
    the session count admits it while it is at most ``session_timeout_ms``
    old on arrival (a negative lag, a clock running ahead, is admitted).
    """
    marks = _admission_marks(session_timeout_ms)
    return events.select("log_partition", "log_offset", "ts", "arrival_ts",
                         *(expr.alias(name) for name, expr in marks.items()))


def drop_late(events: DataFrame, rule: str = "rates", session_timeout_ms: int = 30_000) -> DataFrame:
    """Keeps the events that the processing-time rules admit.

    ``rule="rates"`` keeps events that arrive within their own whole second;
    ``rule="sessions"`` keeps events at most ``session_timeout_ms`` old on arrival.
    """
    column = {"rates": "rate_admitted", "sessions": "session_admitted"}[rule]
    return events.filter(_admission_marks(session_timeout_ms)[column])
