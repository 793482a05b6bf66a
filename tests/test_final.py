"""Results published once: made-up log records in several deliveries, with stops, repeats and late ones."""

import datetime as dt
import random
import re

from tributary.operators.text import windowed_word_count
from tributary.sources.parquet import TEXT_LINES, WEBLOG_RAW
from tributary.session import STATE_STORE
from tributary.streaming.final import closed_visits, final_windows, hourly_statement
from tributary.streaming.sinks import run_available, start
from tributary.streaming.weblog import distinct_records

START = dt.datetime(2026, 3, 2, 9, 50, tzinfo=dt.timezone.utc)


def record(k, arrival, lag, session, url="/ads/page", status=200):
    at = (START + dt.timedelta(seconds=arrival - lag)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3]
    return k, 0, START + dt.timedelta(seconds=arrival), f"1.1.1.1 {at}Z GET {url} {status} 5 {session}"


def log(seed=3, n=400):
    rng = random.Random(seed)
    arrivals = sorted(rng.choice([rng.uniform(0, 4000), 30 * rng.randrange(130)]) for _ in range(n))
    lags = [rng.choice([0, 0, 1.5, -3, 30, 30.001, 29.999, 500, 3700]) for _ in arrivals]
    rows = [record(k, a, lag, rng.choice(["", "x", "y", "z z"]), rng.choice(["/ads/page", "/ads", "/x"]), rng.choice([200, 404]))
            for k, (a, lag) in enumerate(zip(arrivals, lags, strict=True))]
    return [*rows, (n, 0, rows[-1][2], "not a record")]


def events_of(rows):
    """(ts, arrival, url, status, session) in milliseconds, of each valid record once."""
    found = {}
    for k, _, arrival, line in rows:
        f = line.split(" ")
        if len(f) >= 7:
            ts = dt.datetime.strptime(f[1], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
            found[k] = (*((t - START) // dt.timedelta(milliseconds=1) for t in (ts, arrival)), f[3], int(f[4]), f[6])
    return list(found.values())


def plain_visits(rows):
    by_session, late = {}, 0
    for ts, arrival, url, status, session in sorted(events_of(rows)):
        if arrival - ts > 30_000:
            late += 1
            continue
        visits = by_session.setdefault(session, [])
        if not visits or ts - visits[-1][1] > 30_000:
            visits.append([ts, ts, 0, 0, 0])
        visit = visits[-1]
        visit[1:] = [ts, visit[2] + 1, visit[3] + url.startswith("/ads"), visit[4] + (status >= 400)]
    return sorted((s, *v) for s, visits in by_session.items() for v in visits), late


def found_visits(df):
    def ms(t):
        return (t.astimezone(dt.timezone.utc) - START) // dt.timedelta(milliseconds=1)

    return sorted((r.session_id, ms(r.started_at), ms(r.ended_at), r.requests, r.ad_requests, r.errors) for r in df.collect())


def test_visits_over_stops_and_repeated_deliveries(spark, tmp_path):
    rows = log()
    spark.conf.unset(STATE_STORE)
    visits, seen = closed_visits(str(tmp_path / "job")), []
    for k in range(3):
        # every delivery repeats records of the one before; the stream is started anew each time
        part = rows[max(0, 134 * k - 40):134 * (k + 1)]
        spark.createDataFrame(part, WEBLOG_RAW).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = spark.readStream.schema(WEBLOG_RAW).parquet(str(tmp_path / "log"))
        run_available(start(distinct_records(stream), visits, str(tmp_path / "checkpoint")))
        published = found_visits(visits.read(spark))
        assert set(seen) <= set(published)  # nothing that was given out has changed
        seen = published
    assert "RocksDB" in spark.conf.get(STATE_STORE)
    expected, late = plain_visits(rows)
    assert 0 < len(seen) < len(expected) and set(seen) < set(expected)
    for _ in range(2):
        visits.finish(spark)
        assert found_visits(visits.read(spark)) == expected
    assert visits.read_late(spark).count() == late > 0
    assert sum(v[3] for v in expected) + late == len(events_of(rows))


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    rows = log(seed=9, n=120)
    visits = closed_visits(str(tmp_path))
    for number, part in enumerate([rows[:50], rows[50:51], rows[51:]]):
        for _ in range(2):  # the first run counts as one that failed after its last write
            visits(spark.createDataFrame(part, WEBLOG_RAW), number)
    visits.finish(spark)
    assert found_visits(visits.read(spark)) == plain_visits(rows)[0]


def test_events_out_of_order_never_reopen_a_visit(spark, tmp_path):
    visits = closed_visits(str(tmp_path))
    visits(spark.createDataFrame([record(0, 10, 0, "a"), record(1, 500, 0, "b")], WEBLOG_RAW), 0)
    assert [v[0] for v in found_visits(visits.read(spark))] == ["a"]
    visits(spark.createDataFrame([record(2, 15, 0, "a")], WEBLOG_RAW), 1)
    visits.finish(spark)
    assert [(v[0], v[3]) for v in found_visits(visits.read(spark))] == [("a", 1), ("b", 1)]
    assert [r.log_offset for r in visits.read_late(spark).collect()] == [2]


def test_hourly_statement_carries_late_requests_over(spark, tmp_path):
    statement = hourly_statement(str(tmp_path))
    hour = 600  # ten minutes after the start an hour begins
    rows = [record(0, hour - 5, 0, "a"), record(1, hour + 29, 30, "a"), record(2, hour + 30, 31, "a"), record(3, hour - 9, -20, "a"),
            record(4, hour + 40, 0, "a", "/x")]
    statement(spark.createDataFrame(rows, WEBLOG_RAW), 0)

    def read():
        return sorted((r.hour.astimezone(dt.timezone.utc).hour, r.url, r.on_time, r.carried_over) for r in statement.read(spark).collect())

    assert read() == [(9, "/ads/page", 2, 0)]
    statement(spark.createDataFrame([record(5, hour + 3500, 3600, "a"), record(6, hour + 3700, 200, "a")], WEBLOG_RAW), 1)
    assert read() == [(9, "/ads/page", 2, 0), (10, "/ads/page", 1, 2)]
    statement.finish(spark)
    assert read() == [(9, "/ads/page", 2, 0), (10, "/ads/page", 1, 2), (11, "/ads/page", 0, 1)]


def test_windows_are_given_out_once_and_late_lines_kept_apart(spark, tmp_path):
    rng = random.Random(1)
    # made-up lines, some received much earlier than those before them
    lines = [(k, "f", START + dt.timedelta(seconds=2 * k - rng.choice([0, 0, 0, 4, 300])), rng.choice(["a b", "b  a ", "", "b"])) for k in range(300)]
    windows, seen = final_windows(str(tmp_path), lateness="20 seconds"), set()
    for number in range(5):
        windows(spark.createDataFrame(lines[60 * number:60 * number + 60], TEXT_LINES), number)
        published = set(map(tuple, windows.read(spark).collect()))
        assert seen <= published and len(published) == len({row[:3] for row in published})
        seen = published
    assert seen
    windows.finish(spark)
    late = windows.read_late(spark)
    assert 0 < late.count() < 100
    whole = windowed_word_count(spark.createDataFrame(lines, TEXT_LINES), "received_at", "5 seconds", mode="space_trim_end")
    parts = windows.read(spark).unionByName(windowed_word_count(late, "arrival_ts", "5 seconds", mode="space_trim_end"))
    summed = parts.groupBy("window_start", "window_end", "word").agg({"count": "sum"})
    assert sorted(map(tuple, summed.collect())) == sorted(map(tuple, whole.collect()))


def test_empty_log(spark, tmp_path):
    visits = closed_visits(str(tmp_path))
    visits.finish(spark)
    assert visits.read(spark).count() == visits.read_late(spark).count() == 0
    visits(spark.createDataFrame([], WEBLOG_RAW), 0)
    visits.finish(spark)
    assert visits.read(spark).count() == 0


def test_batches_without_events_move_the_clock(spark, tmp_path):
    for results in closed_visits(str(tmp_path / "visits")), hourly_statement(str(tmp_path / "statement")):
        # made-up batches: nothing, an invalid record, one ad request, and an invalid record hours later
        for number, rows in enumerate([[], [(0, 0, START, "not a record")], [record(1, 5, 0, "a")], [(2, 0, START + dt.timedelta(hours=3), "")]]):
            results(spark.createDataFrame(rows, WEBLOG_RAW), number)
            assert results.read(spark).count() == (number == 3)


def kept_of_a_batch(spark, results):
    """The columns that are cached of a batch."""
    combine, seen = results.combine, []

    def watched(rows):
        seen.append(rows._jdf.queryExecution().withCachedData().toString())
        return combine(rows)

    results.combine = watched
    results(spark.createDataFrame(log(n=20), WEBLOG_RAW), 0)
    return set(re.findall(r"(\w+)#\d+", re.search(r"InMemoryRelation \[(.*?)\]", seen[0])[1]))


def test_log_lines_are_not_kept_once_they_are_read(spark, tmp_path):
    assert "session_id" in (kept := kept_of_a_batch(spark, closed_visits(str(tmp_path)))) and "line" not in kept


def test_only_partial_results_are_kept_where_nothing_is_late(spark, tmp_path):
    assert kept_of_a_batch(spark, hourly_statement(str(tmp_path))) == {"hour", "url", "on_time", "carried_over"}
