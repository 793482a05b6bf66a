"""Append-only and keyed Parquet tables, range predicates and path helpers."""

from pyspark.sql import functions as F

from tributary.sources import files, jdbc, paths, tables


def test_append_with_ids_keeps_ids_unique_across_runs(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.range(0, 50).select(F.col("id").alias("v")).repartition(5)
    tables.append_with_ids(spark, path, rows)
    table = tables.append_with_ids(spark, path, rows)
    assert table.count() == 100
    assert table.select("id").distinct().count() == 100
    assert sorted(r.v for r in table.collect()) == sorted(list(range(50)) * 2)


def test_upsert_keeps_untouched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, "a", 1, 10), (2, "b", 1, 20)], "k int, v string, o int, part int")
    tables.upsert(spark, path, first.drop("part"), ["k"], ["o"], "part", F.col("k") * 10)
    second = spark.createDataFrame([(1, "a2", 2), (1, "old", 0)], "k int, v string, o int")
    out = tables.upsert(spark, path, second, ["k"], ["o"], "part", F.col("k") * 10)
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "a2"), (2, "b")]


def test_range_predicates_on_narrow_ranges(spark):
    df = spark.createDataFrame([(k,) for k in [5, 6, 6, 7, None]], "k long")
    for starts in ([], [5], [6, 7], [5, 6, 7, 9]):
        preds = jdbc.range_predicates("k", starts)
        assert len(preds) == len(starts) + 1
        total = sum(df.filter(p).count() for p in preds)
        assert total == df.count()


def test_paths(spark, tmp_path):
    (tmp_path / "a" / "hour=1").mkdir(parents=True)
    (tmp_path / "a" / "hour=1" / "part-0.txt").write_text("x")
    (tmp_path / "a" / "_SUCCESS").write_text("")
    assert paths.exists(spark, str(tmp_path / "a"))
    assert paths.is_directory(spark, str(tmp_path / "a"))
    assert [p.rsplit("/", 1)[1] for p in paths.list_files(spark, str(tmp_path / "a"))] == ["part-0.txt"]
    assert [p.rsplit("/", 1)[1] for p in paths.glob(spark, str(tmp_path / "a" / "hour=*"))] == ["hour=1"]


def test_delimited_files_keep_every_value(spark, tmp_path):
    """Spaces, tabs, quotes, line breaks, empty strings, nulls and a text that other tools use for null."""
    values = [" a ", "a\t", "\ta", 'say "x", y', "two\nlines", "two\r\nlines", "", None, "\\N", "\\", "a,b", "null"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, value string")
    for sep in (",", "\t"):
        path = str(tmp_path / f"sep{ord(sep)}")
        files.write_delimited(df, path, sep, header=sep == ",")
        back = files.read_delimited(spark, path, df.schema, sep, header=sep == ",")
        assert [r.value for r in back.orderBy("id").collect()] == values
