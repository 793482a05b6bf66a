"""The archive in day folders: what its files hold, in which order, and when they roll."""

import datetime as dt
import glob
import shutil

import pytest

from tests.oracle import assert_same_bag
from tributary.plans import weblog_archive
from tributary.plans.weblog_archive import archive, compact, read_archive
from tributary.sources.parquet import WEBLOG_RAW


def test_files_roll_and_keep_order(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 23, 55, tzinfo=dt.timezone.utc)
    # Lines made up for the test: odd ones, a replayed record, and two days.
    lines = ["b", "", " spaces ", "a\nbreak", "tab\t", "b", "last"]
    rows = [(k, 0, start + dt.timedelta(seconds=60 * (k // 2)), line) for k, line in enumerate(lines)]
    rows.append((7, 0, start + dt.timedelta(minutes=5), "next day"))
    raw = spark.createDataFrame([*reversed(rows), rows[0]], WEBLOG_RAW)
    files = {(r.day, r.file_no): r.records for r in archive(spark, raw, str(tmp_path), most=3).collect()}
    assert files == {("260302", 0): 3, ("260302", 1): 3, ("260302", 2): 1, ("260303", 0): 1}
    found = {}
    for path in glob.glob(f"{tmp_path}/archive/day=*/slot=*/file_no=*/*.txt"):
        day, _, number = path.removeprefix(f"{tmp_path}/archive/").split("/")[:3]
        with open(path, newline="") as file:
            found[day[4:], int(number[8:])] = file.read()
    assert found == {("260302", 0): "b\n\n spaces \n", ("260302", 1): "a\nbreak\ntab\t\nb\n", ("260302", 2): "last\n",
                     ("260303", 0): "next day\n"}


def test_records_are_placed_once_however_often_delivered(spark):
    start = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)
    rows = [(k, 0, start + dt.timedelta(seconds=k // 3), f"line {k}") for k in range(12)]
    placed = weblog_archive.in_files(spark.createDataFrame(rows + rows[:5] + rows[2:4], WEBLOG_RAW), most=4).collect()
    assert sorted((r.log_offset, r.file_no) for r in placed) == [(k, k // 4) for k in range(12)]


def test_empty_log(spark, tmp_path):
    assert archive(spark, spark.createDataFrame([], WEBLOG_RAW), str(tmp_path)).count() == 0


def test_merging_keeps_every_line_in_order(spark, tmp_path, monkeypatch):
    start = dt.datetime(2026, 3, 2, 22, 0, tzinfo=dt.timezone.utc)
    # lines made up for the test, some with breaks
    rows = [(k, 0, start + dt.timedelta(seconds=97 * k), f"line {k}" + "\nrest" * (k % 7 == 0)) for k in range(120)]
    home = str(tmp_path)
    archive(spark, spark.createDataFrame(rows, WEBLOG_RAW), home, most=4)
    lines = sorted(map(tuple, read_archive(spark, home).collect()))
    with monkeypatch.context() as patch:  # a run that stops before it turns readers to the new files
        patch.setattr(weblog_archive.versions, "write_next", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            compact(spark, home)
    reader = read_archive(spark, home)
    for _ in range(2):
        days = compact(spark, home, most=1000).collect()
        assert {r.day: r.records for r in days} == {"260302": 75, "260303": 45}
        assert all(r.files_after == 1 < r.files_before for r in days)
        assert sorted(map(tuple, read_archive(spark, home).collect())) == sorted(map(tuple, reader.collect())) == lines
    files = [p for p in (tmp_path / "merged").glob("*/day=260302/*.txt")]
    assert files[-1].read_text() == "".join(f"{line}\n" for _, _, at, line in rows if at.day == 2)


def test_files_lost_since_they_were_listed_stop_a_merge(spark, tmp_path):
    start = dt.datetime(2026, 3, 2, 22, 0, tzinfo=dt.timezone.utc)
    home, earlier = str(tmp_path / "home"), str(tmp_path / "earlier")
    # made-up lines, a line missing among them
    archive(spark, spark.createDataFrame([(k, 0, start, f"line {k % 5}" if k else None) for k in range(20)], WEBLOG_RAW), home, most=4)
    shutil.copytree(f"{home}/archive", f"{earlier}/archive")
    spark.read.parquet(f"{home}/manifest").drop("lines", "content", "files").write.parquet(f"{earlier}/manifest")
    min((tmp_path / "home").glob("archive/*/*/*/*.txt")).unlink()
    with pytest.raises(RuntimeError, match="1 days"):
        compact(spark, home)
    assert [tuple(r) for r in compact(spark, earlier).collect()] == [("260302", 20, 5, 1)]  # a list without contents


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_merged_days_match_reference_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    days = weblog_archive.weblog_archive_compact(spark, folder)
    assert days.filter("files_after < 1 OR files_after >= files_before AND files_before > 1").count() == 0
    assert_same_bag(days.drop("files_after"), folder, weblog_archive.ARCHIVE_COMPACT_SQL)
