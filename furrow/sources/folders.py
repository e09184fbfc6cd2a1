"""Read-only helpers for any file system that Spark can access: local, HDFS or an object store."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    hadoop = spark._jvm.org.apache.hadoop
    path = hadoop.fs.Path(folder)
    fs = path.getFileSystem(_hadoop_conf(spark))
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM to avoid several Py4J calls per entry.
    paths = hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(_hadoop_conf(spark)).exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(_hadoop_conf(spark)).getContentSummary(path).getLength()


def _hadoop_conf(spark: SparkSession) -> JavaObject:
    return spark._jsc.hadoopConfiguration()
