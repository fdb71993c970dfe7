"""Small file-system checks through Spark's Hadoop configuration.

They work for any file system Spark can reach (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def set_times(spark: SparkSession, folder: str, millis_of) -> None:
    """Give each Parquet file below ``folder`` the modification time that ``millis_of`` makes of its path.

    A file stream reads its files in this order.
    """
    fs, hpath = _fs_path(spark, folder)
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        path = files.next().getPath()
        if path.getName().endswith(".parquet"):
            fs.setTimes(path, millis_of(path.toString()), -1)


def children(spark: SparkSession, folder: str) -> list[str]:
    """The names of what lies directly in ``folder``; none if it is missing."""
    fs, hpath = _fs_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job made itself in this run."""
    fs, hpath = _fs_path(spark, folder)
    fs.delete(hpath, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)
