"""Per-second statistics against hand-worked cases and a brute-force definition."""

import datetime as dt
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import clickstream as C

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def events_frame(spark, rows):
    """rows: (epoch ms, session, url, status[, arrival ms])"""
    data = []
    for i, row in enumerate(rows):
        ms, session, url, status = row[:4]
        arrival = row[4] if len(row) > 4 else ms
        data.append((0, i, EPOCH + dt.timedelta(milliseconds=arrival), EPOCH + dt.timedelta(milliseconds=ms),
                     str(session), url, status))
    return spark.createDataFrame(data, "log_partition int, log_offset long, arrival_ts timestamp, ts timestamp, "
                                       "session_id string, url string, response_code int")


def as_seconds(df):
    out = {}
    for r in df.collect():
        t = r["ts"]
        if t.tzinfo is None:
            t = t.replace(tzinfo=dt.timezone.utc)
        out[round((t - EPOCH).total_seconds())] = (r["active_session"], r["ads_per_second"],
                                                   r["request_per_second"], r["error_per_second"])
    return out


def brute_force(rows, interval=1000, timeout=30000):
    seen, rates = defaultdict(set), defaultdict(lambda: [0, 0, 0])
    for ms, session, url, status, *_ in rows:
        own = (ms // interval) * interval + interval
        for tick in range(own, (ms // interval) * interval + timeout + 1, interval):
            seen[tick].add(str(session))
        r = rates[own]
        r[0] += url.startswith("/ads")
        r[1] += 1
        r[2] += status >= 400
    return {t // 1000: (len(s), *rates.get(t, [0, 0, 0])) for t, s in seen.items()}


def test_worked_example(spark):
    rows = [(100, 1, "/", 200), (900, 2, "/ads/page", 200), (1000, 1, "/", 404),
            (2500, 1, "/ads", 200), (40000, 3, "/", 500)]
    got = as_seconds(C.traffic_stats(events_frame(spark, rows)))
    assert got[1] == (2, 1, 2, 0)
    assert got[2] == (2, 0, 1, 1)
    assert got[3] == (2, 1, 1, 0)
    assert all(got[t] == (2, 0, 0, 0) for t in range(4, 31))
    assert got[31] == got[32] == (1, 0, 0, 0)
    assert all(t not in got for t in range(33, 41))
    assert got[41] == (1, 0, 1, 1)
    assert all(got[t] == (1, 0, 0, 0) for t in range(42, 71))
    assert max(got) == 70


def random_rows(seed, n=400, span_ms=900_000):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        hot = rng.random() < 0.35  # one session holds about a third of the rows
        session = "hot" if hot else f"s{rng.randrange(25)}"
        rows.append((rng.randrange(span_ms), session, rng.choice(["/", "/ads", "/adsense/x", "/x/ads"]),
                     rng.choice([200, 200, 404, 500, 301])))
    return rows


def test_matches_brute_force_across_group_boundaries(spark):
    rows = random_rows(7)
    # several group spans, so islands are cut and continued at group boundaries
    got = as_seconds(C.traffic_stats(events_frame(spark, rows), combine_span=60))
    assert got == brute_force(rows)


def test_matches_brute_force_with_replays_and_hourly_ticks(spark):
    rows = random_rows(11, n=300, span_ms=40 * 3_600_000)
    frame = events_frame(spark, rows)
    replayed = frame.unionByName(frame.limit(50))
    got = C.traffic_stats(replayed, "1 hour", "3 hours", dedup_keys=["log_partition", "log_offset"])
    expected = brute_force(rows, 3_600_000, 10_800_000)
    assert as_seconds(got) == expected


def test_rates_sum_to_events(spark):
    rows = random_rows(3)
    total = C.request_rate(events_frame(spark, rows)).agg(F.sum("request_per_second")).first()[0]
    assert total == len(rows)


def test_fill_ticks_adds_zero_rows_only(spark):
    rows = [(100, 1, "/", 200), (40000, 3, "/", 500)]
    stats = C.traffic_stats(events_frame(spark, rows))
    filled = as_seconds(C.fill_ticks(stats))
    assert sorted(filled) == list(range(1, 71))
    assert {t: v for t, v in filled.items() if v != (0, 0, 0, 0)} == as_seconds(stats)


def brute_force_arrival(rows, timeout=30000):
    first = min(r[4] for r in rows) // 1000 + 1
    last = max(r[4] for r in rows) // 1000 + 31
    out = {}
    for t in range(first, last + 1):
        tick = t * 1000
        latest = {}
        for ms, session, url, status, arr in rows:
            if arr < tick:
                key = (arr, ms)
                if session not in latest or key > latest[session][0]:
                    latest[session] = (key, ms)
        active = sum(1 for (_, ms) in latest.values() if ms >= tick - timeout)
        punctual = [r for r in rows if r[4] // 1000 == r[0] // 1000 == t - 1]
        out[t] = (active, sum(r[2].startswith("/ads") for r in punctual), len(punctual),
                  sum(r[3] >= 400 for r in punctual))
    return out


def test_arrival_time_rules_match_brute_force(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(120):
        ms = rng.randrange(200_000)
        lag = rng.choice([0, 0, 300, 2000, 45_000, -4000])
        rows.append((ms, rng.choice(["a", "b", "c", "d"]), rng.choice(["/", "/ads"]), rng.choice([200, 404]),
                     max(0, ms + lag)))
    got = as_seconds(C.arrival_time_stats(events_frame(spark, rows), bucket="1 minute"))
    assert got == brute_force_arrival(rows)


def test_more_arrivals_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(C, "TASK_EVENTS", 10, raising=False)
    rng = random.Random(6)
    rows = [(ms, rng.choice("abc"), "/ads", 200, ms + rng.choice([0, 300, 40_000])) for ms in (rng.randrange(200_000) for _ in range(300))]
    frame, context = events_frame(spark, rows), spark.sparkContext
    context.setJobGroup("arrivals", "statistics by arrival")
    try:
        stats = C.arrival_time_stats(frame.unionByName(frame.limit(40)), bucket="20 seconds", dedup_keys=["log_partition", "log_offset"])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("arrivals") for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) > 20
    assert as_seconds(stats) == brute_force_arrival(rows)


def test_union_and_merge(spark):
    a = spark.createDataFrame([(EPOCH, 2), (EPOCH, 5)], "ts timestamp, request_per_second long")
    b = spark.createDataFrame([(EPOCH, 1)], "ts timestamp, active_session long")
    long_df = C.union_tagged(request_per_second=a, active_session=b)
    assert long_df.count() == 3
    merged = C.merge_metrics(long_df).first()
    assert (merged["request_per_second"], merged["active_session"], merged["ads_per_second"]) == (5, 1, 0)


def test_sessions_come_together_only_as_sums(spark):
    rows = random_rows(1, n=50)
    plan = C.traffic_stats(events_frame(spark, rows), dedup_keys=["log_partition", "log_offset"])
    text = plan._jdf.queryExecution().executedPlan().toString()
    # events by record; sums by (session, interval), by (session, group); change points by (group, tick); each group's timeline
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", text)
    keys = [re.sub(r"#\d+L?", "", s) for s in shuffles]
    assert keys == ["grp", "grp, _tick", "session_id, grp", "session_id, bucket", "session_id, bucket, log_partition, log_offset"]
    assert "Python" not in text


EVENTS = st.lists(
    st.tuples(st.integers(0, 700_000), st.sampled_from(["a", "b", "hot", "hot", "hot"]),
              st.sampled_from(["/", "/ads", "/adsense/u", "/x/ads"]), st.sampled_from([200, 301, 404, 500])),
    min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(EVENTS, st.sampled_from([(1000, 30_000, 60), (1000, 5000, 6), (2000, 8000, 5)]))
def test_statistics_match_definition_on_generated_events(spark, rows, shape):
    interval, timeout, span = shape
    frame = events_frame(spark, rows)
    replayed = frame.unionByName(frame.limit(3))
    got = C.traffic_stats(replayed, interval, timeout, dedup_keys=["log_partition", "log_offset"], combine_span=span)
    assert as_seconds(got) == {t: v for t, v in brute_force(rows, interval, timeout).items()}


ARRIVALS = st.lists(
    st.tuples(st.integers(0, 120_000), st.sampled_from(["a", "b", "c"]), st.sampled_from(["/", "/ads"]),
              st.sampled_from([200, 404]), st.sampled_from([0, 0, 150, 900, 1500, 31_000, 45_000, -2500])),
    min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(ARRIVALS)
def test_arrival_rules_match_definition_on_generated_events(spark, rows):
    events = [(ms, s, u, c, max(0, ms + lag)) for ms, s, u, c, lag in rows]
    got = as_seconds(C.arrival_time_stats(events_frame(spark, events), bucket="20 seconds"))
    assert got == brute_force_arrival(events)
