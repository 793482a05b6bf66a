"""Managed and external tables, appends, and the streamed relay encoding."""

import json

from tributary.plans import staff_tables
from tributary.sources import catalog
from tributary.sources.parquet import DEPARTMENTS, EMPLOYEES
from tributary.streaming.weblog import relay_value


def test_managed_drop_removes_files_external_drop_keeps_them(spark, tmp_path):
    import datetime as dt
    d = dt.date(1960, 1, 1)
    df = spark.createDataFrame([(1, d, "Ann ", "Lee", "F", d, None), (1, d, "Ann ", "Lee", "F", d, None)], EMPLOYEES)
    csv = str(tmp_path / "csv")
    df.write.option("ignoreTrailingWhiteSpace", False).csv(csv)
    managed = staff_tables.managed_staff_table(spark, csv, str(tmp_path / "managed"))
    assert sorted(map(tuple, managed.collect())) == sorted(map(tuple, df.collect()))
    external = staff_tables.external_staff_table(spark, csv, str(tmp_path / "external"))
    assert external.count() == 2


def test_append_creates_then_appends(spark, tmp_path):
    db = staff_tables.new_database(spark, str(tmp_path))
    rows = spark.createDataFrame([("d1", "A"), ("d2", "B")], DEPARTMENTS)
    catalog.append_rows(rows, f"{db}.departments")
    catalog.append_rows(rows, f"{db}.departments")
    assert spark.table(f"{db}.departments").count() == 4


def test_relay_value_decodes_to_the_line(spark):
    lines = ['plain', 'quote " and \\ backslash', "tab\tand\nnewline", "", "héllo ✓"]
    got = spark.createDataFrame([(s,) for s in lines], "line string").select(relay_value().alias("v")).collect()
    assert [json.loads(r.v) for r in got] == lines


def test_query_over_named_views(spark):
    from tributary.sources.catalog import query
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, 10)], "k int, n int")
    rows = query(spark, "SELECT a.v, b.n FROM a JOIN b ON a.k = b.k", a=a, b=b).collect()
    assert [(r.v, r.n) for r in rows] == [("x", 10)]


def test_line_stream_from_files(spark, tmp_path):
    from tributary.sources.files import read_line_stream
    from tributary.streaming.sinks import BatchPartitionSink, preview, run_available, start
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_text("one\ntwo\n")
    (folder / "b.log").write_text("three\n")
    sink = BatchPartitionSink(str(tmp_path / "out"))
    run_available(start(read_line_stream(spark, str(folder), max_files_per_trigger=1), sink,
                        str(tmp_path / "checkpoint")))
    got = sink.read(spark, "value string")
    assert sorted(r.value for r in got.collect()) == ["one", "three", "two"]
    assert got.select("batch_id").distinct().count() == 2
    assert preview(got, 2) is None
