"""File-system checks through Hadoop, so they work for any cluster file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files under ``path`` (recursive), skipping hidden and marker files."""
    fs, hpath = _fs_path(spark, path)
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        found.append(status.getPath().toString())
    return sorted(found)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (metadata only, no data is read)."""
    fs, hpath = _fs_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    return sorted(status.getPath().toString() for status in (statuses or []))
