"""The log archived in day folders, with a list of every file for audits."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import ticks
from tributary.operators import weblog as W
from tributary.session import scratch_path, use_utc
from tributary.sources import versions
from tributary.sources.parquet import read_table
from tributary.streaming.weblog import ROLL_INTERVAL, ROLL_RECORDS, arrival_day

#: Lines of a merged file, about.
LARGE_FILE = 5_000_000
FILE = ["day", "slot", "file_no"]
ORDER = ["arrival_ts", *W.RECORD_KEY]


def in_files(records: DataFrame, interval: str | int = ROLL_INTERVAL, most: int = ROLL_RECORDS) -> DataFrame:
    """Each record once with its file: its day, its slot in epoch seconds, and the file's number in the slot.

    Records are numbered within their second and the seconds' counts added up, so no task sorts a whole slot.
    Copies of a record arrive in the same second, so they are found where records are numbered, and lines move once for both.
    """
    seconds = ticks.parse_duration_ms(interval) // 1000
    rows = W.dedup_records(records.withColumn("second", F.unix_seconds("arrival_ts")).repartition("second"))
    slot = F.col("second") - F.pmod("second", F.lit(seconds))
    keys = records.select(F.unix_seconds("arrival_ts").alias("second"), *W.RECORD_KEY).distinct()  # without the lines
    counts = keys.groupBy("second").count()
    earlier = Window.partitionBy(slot).orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("second", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("second").orderBy(*ORDER)) - 1
    day = F.coalesce(arrival_day(), F.lit(""))  # never null, which keeps the writer from sorting again
    return rows.withColumn("number", number).join(counts, "second").select(
        *records.columns, day.alias("day"), slot.alias("slot"), F.floor((F.col("before") + F.col("number")) / most).alias("file_no"))


def _content() -> list[Column]:
    """The number of lines, and a sum over them that changes if any of them does."""
    return [F.count("*").alias("lines"), F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("content")]


def archive(spark: SparkSession, raw: DataFrame, home: str, interval: str | int = ROLL_INTERVAL, most: int = ROLL_RECORDS) -> DataFrame:
    """Writes each record once as a line of text and returns the list of files.

    Files lie at ``home/archive/day=<yyMMdd>/slot=<epoch seconds>/file_no=<n>``. Fails if they don't hold what the list says.
    The list at ``home/manifest`` also has the content of each file, for those who copy its lines (:func:`compact`).
    """
    placed = in_files(raw, interval, most).persist(StorageLevel.DISK_ONLY)  # for the files and for the list
    (placed.repartition("slot", "file_no").sortWithinPartitions(*FILE, *ORDER).select("line", *FILE)
     .write.partitionBy(*FILE).text(f"{home}/archive"))
    breaks = F.length("line") - F.length(F.replace("line", F.lit("\n"), F.lit("")))
    lines = spark.read.schema("value string").option("lineSep", "\n").text(f"{home}/archive").withColumn("file", F.input_file_name())
    files = lines.groupBy("file").agg(*_content()).groupBy(
        F.regexp_extract("file", r"/slot=(-?\d+)/", 1).cast("long").alias("slot"),
        F.regexp_extract("file", r"/file_no=(\d+)/", 1).cast("long").alias("file_no")).agg(
        F.sum("lines").alias("lines"), F.sum("content").alias("content"), F.count("*").alias("files"))
    placed.groupBy(*FILE).agg(
        F.count("*").alias("records"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"),
        F.sum(breaks).alias("breaks")).join(files, ["slot", "file_no"], "full").write.parquet(f"{home}/manifest")
    placed.unpersist()

    manifest = spark.read.parquet(f"{home}/manifest")
    sound = F.col("lines").eqNullSafe(F.col("records") + F.col("breaks")) & F.col("files").eqNullSafe(1)
    wrong = manifest.filter(~sound).count()
    if wrong:
        raise RuntimeError(f"{wrong} files of {home}/archive differ from the list")
    return manifest.select("day", F.timestamp_seconds("slot").alias("slot"), "file_no", "records", "first_arrival", "last_arrival")


def _lines(spark: SparkSession, folder: str, *folders: str) -> DataFrame:
    """Lines of text with the values of the folders that they lie in, which text files take as text only."""
    schema = ", ".join(f"{c} string" for c in ("value", "day", *folders))
    return spark.read.schema(schema).option("lineSep", "\n").text(folder)


def compact(spark: SparkSession, home: str, most: int = LARGE_FILE) -> DataFrame:
    """Merges the files of each archived day into few of about ``most`` lines; returns (day, records, files_before, files_after).

    The lines keep their order. New files lie beside the old ones, and are checked against what these held when they were
    listed, before a new list of folders turns all readers (:func:`read_archive`) to them at once. Days that were merged before stay as they are.
    """
    manifest = spark.read.parquet(f"{home}/manifest")
    days = manifest.groupBy("day").agg(F.sum("records").alias("records"), F.count("*").alias("files_before"))
    listed = versions.newest(spark, f"{home}/merged/list")
    done = spark.read.parquet(listed) if listed else None
    open_ = days if done is None else days.join(done, "day", "left_anti")
    if open_.isEmpty():
        return days.withColumn("files_after", F.lit(0).cast("long")) if done is None else done.drop("folder")
    folder = f"{home}/merged/{uuid.uuid4().hex[:12]}"

    files = F.greatest(F.least(F.ceil(F.col("records") / most), F.col("files_before") - 1), F.lit(1))
    old = _lines(spark, f"{home}/archive", "slot", "file_no").withColumns(
        {"slot": F.col("slot").cast("long"), "file_no": F.col("file_no").cast("long"), "place": F.monotonically_increasing_id()})
    dealt = old.join(open_.select("day", files.alias("files")), "day").select(
        "value", F.coalesce("day", F.lit("")).alias("day"), F.pmod(F.xxhash64("slot"), "files").alias("file"), "slot", "file_no", "place")
    (dealt.repartition("day", "file").sortWithinPartitions("day", "file", "slot", "file_no", "place").select("value", "day")
     .write.partitionBy("day").option("lineSep", "\n").text(folder))

    new = _lines(spark, folder).withColumn("file", F.input_file_name()).groupBy("day").agg(
        *_content(), F.count_distinct("file").alias("files_after")).checkpoint()
    if "content" in manifest.columns:
        held = manifest.groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("content").alias("content"))
    else:  # lists written by earlier versions
        held = old.groupBy("day").agg(*_content())
    wrong = held.join(open_, "day", "left_semi").join(new, ["day", "lines", "content"], "left_anti").count()
    if wrong:
        raise RuntimeError(f"{wrong} days of {folder} differ from the archive")
    merged = open_.join(new, "day").select("day", "records", "files_before", "files_after", F.lit(folder).alias("folder"))
    versions.write_next(spark, f"{home}/merged/list", merged if done is None else done.unionByName(merged))
    return spark.read.parquet(versions.newest(spark, f"{home}/merged/list")).drop("folder")


def read_archive(spark: SparkSession, home: str) -> DataFrame:
    """(day, value) for every line of the archive: from the merged files of days that have them, else from the first ones."""
    lines, listed = _lines(spark, f"{home}/archive", "slot", "file_no").select("day", "value"), versions.newest(spark, f"{home}/merged/list")
    if listed is None:
        return lines
    folders: dict[str, list[str]] = {}
    for row in spark.read.parquet(listed).select("folder", "day").collect():
        folders.setdefault(row.folder, []).append(row.day)
    found = lines.filter(~F.col("day").isin([day for days in folders.values() for day in days]))
    for folder, days in folders.items():
        found = found.unionByName(_lines(spark, folder).select("day", "value").filter(F.col("day").isin(days)))
    return found


def weblog_archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the log and merges each day's many small files into few large ones."""
    use_utc(spark)
    home = scratch_path(spark, "weblog-merged")
    archive(spark, read_table(spark, data_dir, "weblog_raw"), home)
    return compact(spark, home)


def weblog_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives the log in files of at most ten minutes and 10,000 records, and lists them."""
    use_utc(spark)
    return archive(spark, read_table(spark, data_dir, "weblog_raw"), scratch_path(spark, "weblog-files"))


# Reference SQL (DuckDB).
ARCHIVE_MANIFEST_SQL = """
WITH records AS (
  SELECT DISTINCT log_partition, log_offset, arrival_ts, epoch_us(arrival_ts) // 600000000 * 600 AS slot FROM weblog_raw
), placed AS (
  SELECT *, (row_number() OVER (PARTITION BY slot ORDER BY arrival_ts, log_partition, log_offset) - 1) // 10000 AS file_no
  FROM records
)
SELECT strftime(to_timestamp(slot) AT TIME ZONE 'UTC', '%y%m%d') AS day, to_timestamp(slot) AS slot, file_no,
       count(*) AS records, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM placed GROUP BY placed.slot, file_no"""

# All but the number of files afterwards, which is free.
ARCHIVE_COMPACT_SQL = "SELECT day, sum(records)::BIGINT AS records, count(*) AS files_before FROM (" + ARCHIVE_MANIFEST_SQL + ") GROUP BY day"
