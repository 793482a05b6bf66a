"""Streams over several files and restarts equal the batch results; re-run batches change nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tributary.operators import clickstream as C
from tributary.operators import text as X
from tributary.operators import weblog as W
from tributary.plans.weblog_streams import topic_consume_resume
from tributary.sources.parquet import TEXT_LINES, WEBLOG_RAW, read_table, read_table_stream
from tributary.streaming import clickstream as S
from tributary.streaming import text as ST
from tributary.streaming import weblog as SW
from tributary.streaming.sinks import run_available

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, 0, 0, 0, tzinfo=UTC)


def log_rows(n, start_offset=0, late_every=7):
    rows = []
    for i in range(n):
        event = BASE + dt.timedelta(seconds=3 * i + 0.25)
        arrival = event + dt.timedelta(seconds=2)
        if i % late_every == 0:
            event -= dt.timedelta(hours=2)  # arrives two hours late
        url = "/ads/page" if i % 3 == 0 else "/"
        status = 404 if i % 5 == 0 else 200
        line = f"10.0.0.{i % 4} {event.strftime('%Y-%m-%dT%H:%M:%S.%f')[:-3]}Z GET {url} {status} 120 s{i % 6}"
        rows.append((start_offset + i, i % 3, arrival, line))
    # made-up corrupted line, to be quarantined
    rows.append((start_offset + n, 0, BASE, "broken"))
    return rows


def write_part(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def stats_of(df):
    return sorted(tuple(r) for r in df.select(*C.STATS_COLUMNS).collect())


def test_stats_stream_restart_and_replay_equal_batch(spark):
    folder = tempfile.mkdtemp(prefix="stream-")
    home = tempfile.mkdtemp(prefix="stats-")
    first, second = log_rows(60), log_rows(60, start_offset=1000)
    write_part(spark, folder, "weblog_raw", first, WEBLOG_RAW)
    sink = S.TrafficStatsSink(home)
    stream = read_table_stream(spark, folder, "weblog_raw", max_files_per_trigger=1)
    run_available(S.traffic_stats_stream(stream, sink, f"{home}/checkpoint"))
    # a restart delivers new records plus a replayed run of old ones
    write_part(spark, folder, "weblog_raw", second + first[:10], WEBLOG_RAW)
    stream = read_table_stream(spark, folder, "weblog_raw", max_files_per_trigger=1)
    run_available(S.traffic_stats_stream(stream, sink, f"{home}/checkpoint"))

    batch = C.traffic_stats(W.valid_events(W.classify_records(read_table(spark, folder, "weblog_raw"))),
                            dedup_keys=W.RECORD_KEY)
    assert stats_of(sink.read_stats(spark)) == stats_of(batch)
    assert sink.read_quarantine(spark).count() == 2

    # a new micro-batch, then the same micro-batch run again (as after a failure)
    extra = spark.createDataFrame(log_rows(20, start_offset=5000), WEBLOG_RAW)
    sink(extra, 90)
    once = stats_of(sink.read_stats(spark))
    sink(extra, 90)
    assert stats_of(sink.read_stats(spark)) == once
    everything = read_table(spark, folder, "weblog_raw").unionByName(extra)
    assert once == stats_of(C.traffic_stats(W.valid_events(W.classify_records(everything)),
                                            dedup_keys=W.RECORD_KEY))


def test_typed_insert_rejects_mismatched_schema_before_writing(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS typed_sink_test")
    spark.sql("DROP TABLE IF EXISTS typed_sink_test.events")
    spark.sql("CREATE TABLE typed_sink_test.events (f0 string, f1 bigint) USING parquet")
    folder = tempfile.mkdtemp(prefix="typed-")
    write_part(spark, folder, "weblog_raw", log_rows(3), WEBLOG_RAW)
    stream = read_table_stream(spark, folder, "weblog_raw").select(F.col("line").alias("f0"),
                                                                   F.col("line").alias("f1"))
    try:
        SW.typed_insert(stream, "typed_sink_test.events", f"{folder}/checkpoint")
        raise AssertionError("a string column into a bigint column must be rejected")
    except TypeError as error:
        assert "does not match" in str(error)
    assert spark.table("typed_sink_test.events").count() == 0


def text_rows(n, start=0):
    words = ["alpha", "Beta", "", "gamma  delta", " lead", "trail ", "   ", "x\ty"]
    return [(start + i, "f.txt", BASE + dt.timedelta(seconds=1.7 * i), words[i % len(words)] + f" w{i % 5}")
            for i in range(n)]


def test_windowed_and_running_counts_equal_batch_across_files(spark):
    folder = tempfile.mkdtemp(prefix="text-")
    first, second = text_rows(40), text_rows(40, start=100)
    write_part(spark, folder, "text_lines", first, TEXT_LINES)
    write_part(spark, folder, "text_lines", second, TEXT_LINES)
    lines = read_table(spark, folder, "text_lines")

    home = tempfile.mkdtemp(prefix="win-")
    streamed = ST.windowed_counts(read_table_stream(spark, folder, "text_lines", max_files_per_trigger=1),
                                  home, "received_at", "10 seconds", "5 seconds")
    batch = X.windowed_word_count(lines, "received_at", "10 seconds", "5 seconds")
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))

    sink = ST.running_word_count(read_table_stream(spark, folder, "text_lines", max_files_per_trigger=1),
                                 tempfile.mkdtemp(prefix="run-"))
    expected = X.word_count(lines, mode="space")
    assert sorted(map(tuple, sink.read(spark).collect())) == sorted(map(tuple, expected.collect()))

    per_batch = ST.micro_batch_word_count(
        read_table_stream(spark, folder, "text_lines", max_files_per_trigger=1), tempfile.mkdtemp(prefix="mb-"))
    assert per_batch.select("batch_id").distinct().count() == 2
    assert per_batch.agg(F.sum("count")).first()[0] == expected.agg(F.sum("count")).first()[0]


def test_archive_keeps_each_line_once_and_rolls_files(spark):
    folder = tempfile.mkdtemp(prefix="arch-")
    rows = log_rows(50)
    write_part(spark, folder, "weblog_raw", rows + rows[:5], WEBLOG_RAW)
    home = tempfile.mkdtemp(prefix="archive-")
    sink = SW.archive_by_day(read_table_stream(spark, folder, "weblog_raw"), home, max_records=7)
    lines = sink.read_lines(spark)
    assert sorted(r.value for r in lines.collect()) == sorted(r[3] for r in rows)
    assert set(r.day for r in lines.collect()) == {"260302"}
    files = [f for _, _, names in os.walk(f"{home}/archive") for f in names if f.endswith(".txt")]
    assert len(files) >= len(rows) // 7


def test_fan_out_sinks_resume_independently(spark):
    folder = tempfile.mkdtemp(prefix="fan-")
    home = tempfile.mkdtemp(prefix="fan-home-")
    first, second = log_rows(20), log_rows(20, start_offset=500)
    write_part(spark, folder, "weblog_raw", first, WEBLOG_RAW)
    for query in SW.fan_out(read_table_stream(spark, folder, "weblog_raw"), home).values():
        run_available(query)
    write_part(spark, folder, "weblog_raw", second + first[:5], WEBLOG_RAW)
    for query in SW.fan_out(read_table_stream(spark, folder, "weblog_raw"), home).values():
        run_available(query)
    archived = sorted((r.log_partition, r.log_offset) for r in spark.read.parquet(f"{home}/archive").collect())
    relayed = spark.read.parquet(f"{home}/topics/topic=weblog").collect()
    expected = sorted({(r[1], r[0]) for r in first + second})
    assert archived == expected
    assert sorted(tuple(int(x) for x in r.key.split(":")) for r in relayed) == expected


def test_windowed_counts_take_lines_of_any_age(spark):
    folder = tempfile.mkdtemp(prefix="late-")
    write_part(spark, folder, "text_lines", text_rows(40, start=5000), TEXT_LINES)
    home = tempfile.mkdtemp(prefix="late-home-")

    def run():
        return ST.windowed_counts(read_table_stream(spark, folder, "text_lines"), home, "received_at", "10 seconds", "5 seconds")

    run()
    write_part(spark, folder, "text_lines", text_rows(40), TEXT_LINES)  # older lines, delivered after a restart
    expected = X.windowed_word_count(read_table(spark, folder, "text_lines"), "received_at", "10 seconds", "5 seconds")
    assert sorted(map(tuple, run().collect())) == sorted(map(tuple, expected.collect()))


def test_topic_is_consumed_once_over_a_stop(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    parts = [log_rows(15, start_offset=100 * k) for k in range(4)]
    for part in parts:
        write_part(spark, folder, "weblog_raw", part + parts[0][:3], WEBLOG_RAW)
    consumed = topic_consume_resume(spark, folder).collect()
    assert sorted((r.log_offset, r.log_partition) for r in consumed) == sorted(r[:2] for part in parts for r in part)
    # a file that was listed but not yet planned when the stream stopped is taken together with the next one
    assert len(parts) - 1 <= len({r.batch_id for r in consumed}) <= len(parts)


def test_consumer_resumes_where_it_stopped(spark):
    from tributary.streaming.sinks import BatchPartitionSink, start
    folder = tempfile.mkdtemp(prefix="consume-")
    home = tempfile.mkdtemp(prefix="consume-home-")
    sink = BatchPartitionSink(f"{home}/consumed")
    first, second = log_rows(15), log_rows(15, start_offset=300)
    write_part(spark, folder, "weblog_raw", first, WEBLOG_RAW)
    run_available(start(SW.distinct_records(read_table_stream(spark, folder, "weblog_raw")), sink, f"{home}/cp"))
    after_first = sink.read(spark, "x int").select("batch_id").distinct().count()
    write_part(spark, folder, "weblog_raw", second, WEBLOG_RAW)
    run_available(start(SW.distinct_records(read_table_stream(spark, folder, "weblog_raw")), sink, f"{home}/cp"))
    consumed = sink.read(spark, "x int")
    keys = [(r.log_partition, r.log_offset) for r in consumed.collect()]
    assert len(keys) == len(set(keys)) == len(first) + len(second)
    assert consumed.select("batch_id").distinct().count() > after_first


def test_stamp_arrival_is_constant_within_a_batch(spark):
    from tributary.streaming.sinks import BatchPartitionSink, start
    folder = tempfile.mkdtemp(prefix="stamp-")
    home = tempfile.mkdtemp(prefix="stamp-home-")
    write_part(spark, folder, "weblog_raw", log_rows(10), WEBLOG_RAW)
    write_part(spark, folder, "weblog_raw", log_rows(10, start_offset=100), WEBLOG_RAW)
    sink = BatchPartitionSink(f"{home}/stamped")
    stream = SW.stamp_arrival(read_table_stream(spark, folder, "weblog_raw", max_files_per_trigger=1))
    run_available(start(stream, sink, f"{home}/cp"))
    stamped = sink.read(spark, "x int")
    assert stamped.count() == 22 and stamped.filter(F.col("ingest_ts").isNull()).count() == 0
    per_batch = stamped.groupBy("batch_id").agg(F.countDistinct("ingest_ts").alias("n")).collect()
    assert len(per_batch) == 2 and all(r.n == 1 for r in per_batch)


def test_records_delivered_out_of_arrival_order_all_count(spark):
    """Each part holds older and newer records than the last, and the oldest half comes after a restart."""
    folder, home = tempfile.mkdtemp(prefix="disorder-"), tempfile.mkdtemp(prefix="disorder-home-")
    rows = [(r[0], r[1], r[2] + dt.timedelta(hours=(i * 7) % 20), r[3]) for i, r in enumerate(log_rows(80))]
    old, new = sorted(rows, key=lambda r: r[2])[:40], sorted(rows, key=lambda r: r[2])[40:]
    sink = S.TrafficStatsSink(home)
    for parts in ((new[::2], new[1::2]), (old[::2], old[1::2] + new[:9])):
        for part in parts:
            write_part(spark, folder, "weblog_raw", part, WEBLOG_RAW)
        stream = read_table_stream(spark, folder, "weblog_raw", max_files_per_trigger=1)
        run_available(S.traffic_stats_stream(stream, sink, f"{home}/checkpoint"))
        archive = SW.archive_by_day(read_table_stream(spark, folder, "weblog_raw", max_files_per_trigger=1), f"{home}/days")
    batch = C.traffic_stats(W.parse_weblog(read_table(spark, folder, "weblog_raw")))
    assert stats_of(sink.read_stats(spark)) == stats_of(batch)
    archived = [(r.log_partition, r.log_offset) for r in archive.read_manifest(spark).collect()]
    assert sorted(archived) == sorted({(r[1], r[0]) for r in rows})
