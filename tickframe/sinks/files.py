"""File-system helpers that go through Hadoop's FileSystem, so any shared store works."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder holds a data file: no marker and not part of an unfinished write."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        file = it.next().getPath()
        if not file.getName().startswith(("_", ".")) and "/_temporary/" not in file.toString():
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def qualified(spark: SparkSession, path: str) -> str:
    """A path with its file system: Spark's default one where the path names none."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toString()
    return uri.replace("file:/", "file:///", 1) if re.match("file:/[^/]", uri) else uri
