"""Log-line parsing, quarantine, replay removal, request predicates and arrival rules."""

import datetime as dt

import pytest
from tributary.operators import weblog as W
from tributary.sources.parquet import WEBLOG_RAW

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2026, 3, 2, 0, 0, 30, tzinfo=UTC)
SESSION = "00000001-0000-4000-8000-000000000001"


def raw(spark, lines):
    rows = [(i, 0, ARRIVAL, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, WEBLOG_RAW)


def by_offset(df):
    return {r["log_offset"]: r for r in df.collect()}


def test_valid_forms_of_the_time_field(spark):
    lines = [
        f"10.0.0.1 2026-03-02T00:01Z GET / 200 100 {SESSION}",
        f"10.0.0.1 2026-03-02T00:01:02Z GET / 200 100 {SESSION}",
        f"10.0.0.1 2026-03-02T00:01:02.123Z GET / 200 100 {SESSION}",
        f"10.0.0.1 2026-03-02T00:01:02.123456Z GET / 200 100 {SESSION}",
        f"10.0.0.1 2026-03-02T00:01:02.123456789Z GET / 200 100 {SESSION}",
        f"10.0.0.1 2026-03-02T09:01:02.5+09:00 GET / 200 100 {SESSION}",
        f"10.0.0.1 2026-03-02T00:01:02 GET / 200 100 {SESSION} extra-field",
    ]
    got = by_offset(W.parse_weblog(raw(spark, lines)))
    ts = {k: r["ts"].replace(tzinfo=None) if r["ts"].tzinfo else r["ts"] for k, r in got.items()}
    assert len(got) == 7
    assert ts[0] == dt.datetime(2026, 3, 2, 0, 1, 0)
    assert ts[2] == dt.datetime(2026, 3, 2, 0, 1, 2, 123000)
    assert ts[3] == dt.datetime(2026, 3, 2, 0, 1, 2, 123000)  # truncated to milliseconds
    assert ts[4] == dt.datetime(2026, 3, 2, 0, 1, 2, 123000)
    assert ts[5] == dt.datetime(2026, 3, 2, 0, 1, 2, 500000)  # offset honoured
    assert got[6]["session_id"] == SESSION  # extra fields ignored


def test_quarantine_reasons_in_order(spark):
    # Deliberately corrupted log lines, made up for this test.
    lines = [
        f"10.0.0.1 2026-03-02T00:00:01Z GET / 200 {SESSION}",        # six fields
        f"10.0.0.1 2026-13-02T00:00:01Z GET / 200 100 {SESSION}",    # invalid month
        f"10.0.0.1 2026-03-02T00:00:01Z GET / - 100 {SESSION}",      # status '-'
        f"10.0.0.1 2026-03-02T00:00:01Z GET / 200 n/a {SESSION}",    # response time 'n/a'
        "",                                                          # empty line
        f"  10.0.0.1  2026-03-02T00:00:01Z GET / 200 100 {SESSION}",  # doubled spaces
        f"10.0.0.1 2026-03-02T00:00:01Z GET / abc n/a {SESSION}",    # two faults: the first wins
        f"10.0.0.1 2026-03-02T00:00:01Z GET / 200 100 {SESSION}",    # valid
    ]
    reasons = {r["log_offset"]: r["reason"] for r in W.quarantine(raw(spark, lines)).collect()}
    assert reasons == {0: "field_count", 1: "bad_timestamp", 2: "bad_status", 3: "bad_response_time",
                       4: "field_count", 5: "bad_timestamp", 6: "bad_status"}
    assert W.parse_weblog(raw(spark, lines)).count() == 1


def test_error_modes(spark):
    lines = [f"10.0.0.1 2026-03-02T00:00:01Z GET / 200 100 {SESSION}", "bad line"]  # second line made up, invalid
    kept = W.parse_weblog(raw(spark, lines), on_error="keep").collect()
    assert sorted((r["reason"] or "") for r in kept) == ["", "field_count"]
    with pytest.raises(Exception, match="invalid log record"):
        W.parse_weblog(raw(spark, lines), on_error="fail").collect()
    with pytest.raises(ValueError):
        W.parse_weblog(raw(spark, lines), on_error="ignore")


def test_replayed_records_count_once(spark):
    line = f"10.0.0.1 2026-03-02T00:00:01Z GET / 200 100 {SESSION}"
    rows = [(7, 1, ARRIVAL, line), (7, 1, ARRIVAL, line), (8, 1, ARRIVAL, line)]
    df = spark.createDataFrame(rows, WEBLOG_RAW)
    assert W.parse_weblog(df).count() == 2
    assert W.dedup_records(df).count() == 2


def test_ad_and_error_predicates(spark):
    urls = ["/ads", "/ads/page?slot=3", "/adsense/unit", "/x/ads", "/ADS", "/docs/page"]
    df = spark.createDataFrame([(u, c) for u, c in zip(urls, [399, 400, 500, 301, 404, 503])], "url string, response_code int")
    assert sorted(r.url for r in W.ad_requests(df).collect()) == ["/ads", "/ads/page?slot=3", "/adsense/unit"]
    assert sorted(r.response_code for r in W.error_requests(df).collect()) == [400, 404, 500, 503]


def test_arrival_admission_rules(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)
    rows = [
        (0, 0, base + dt.timedelta(seconds=1.1), base + dt.timedelta(seconds=0.9)),
        (1, 0, base + dt.timedelta(seconds=30), base),
        (2, 0, base + dt.timedelta(seconds=30, milliseconds=1), base),
        (3, 0, base, base + dt.timedelta(seconds=5)),
    ]
    events = spark.createDataFrame(rows, "log_offset long, log_partition int, arrival_ts timestamp, ts timestamp")
    got = by_offset(W.admission(events))
    assert (got[0]["rate_admitted"], got[0]["session_admitted"]) == (False, True)
    assert got[1]["lag_ms"] == 30000 and got[1]["session_admitted"]
    assert got[2]["lag_ms"] == 30001 and not got[2]["session_admitted"]
    assert got[3]["lag_ms"] == -5000 and got[3]["session_admitted"]


def test_parse_is_evaluated_once(spark):
    """Valid rows are picked by a generator, so no filter re-runs the parsing."""
    lines = [f"10.0.0.1 2026-03-02T00:00:01Z GET / 200 100 {SESSION}"]
    plan = W.parse_weblog(raw(spark, lines))._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" in plan
    assert "Filter" not in plan


def test_drop_late_rules(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)
    rows = [(0, 0, base + dt.timedelta(seconds=1.1), base + dt.timedelta(seconds=0.9)),
            (1, 0, base + dt.timedelta(seconds=0.95), base + dt.timedelta(seconds=0.9)),
            (2, 0, base + dt.timedelta(seconds=31), base)]
    events = spark.createDataFrame(rows, "log_offset long, log_partition int, arrival_ts timestamp, ts timestamp")
    assert sorted(r.log_offset for r in W.drop_late(events, "rates").collect()) == [1]
    assert sorted(r.log_offset for r in W.drop_late(events, "sessions").collect()) == [0, 1]
