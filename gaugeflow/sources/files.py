"""Small files and folders on any file system that the session can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, name: str):
    """The path and its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, name: str) -> bool:
    """Whether a file or folder exists."""
    path, files = hadoop_path(spark, name)
    return files.exists(path)


def read_bytes(spark: SparkSession, name: str) -> bytes | None:
    """The content of a small file; None if there is no such file."""
    path, files = hadoop_path(spark, name)
    if not files.exists(path) or files.getFileStatus(path).isDirectory():
        return None
    stream = files.open(path)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, name: str, data: bytes) -> None:
    """Write a small file that does not exist yet."""
    path, files = hadoop_path(spark, name)
    stream = files.create(path, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
