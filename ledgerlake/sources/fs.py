"""Small file-system queries through the Hadoop FileSystem the session already uses.

These only answer questions about paths (exists, list children); no data
moves through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def child_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Names of the files in ``path`` and their modification times (milliseconds)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(p) if s.isFile())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (replacing one that exists)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()
