"""Success markers and folder checks on the job's file system (HDFS, S3, local)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_marker(spark: SparkSession, folder: str, name: str = "_SUCCESS") -> str:
    """Create (or replace) an empty marker file in ``folder``."""
    fs, p = _fs_path(spark, f"{folder.rstrip('/')}/{name}")
    fs.create(p, True).close()
    return p.toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern; none if its folder is missing."""
    fs, p = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def is_empty_or_missing(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return (not fs.exists(p)) or len(fs.listStatus(p)) == 0


def write_markers(spark: SparkSession, folders: list[str], name: str = "_SUCCESS", threads: int = 16) -> None:
    """Create a marker in each folder; the file system is resolved once and
    the creates are issued concurrently (each is a round trip to the store)."""
    if not folders:
        return
    from concurrent.futures import ThreadPoolExecutor

    jvm = spark.sparkContext._jvm
    fs, _ = _fs_path(spark, folders[0])

    def one(folder: str) -> None:
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}"), True).close()

    with ThreadPoolExecutor(max_workers=min(threads, len(folders))) as pool:
        list(pool.map(one, folders))
