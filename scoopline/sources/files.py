"""Small files and listings on any store that the session can reach (HDFS, object stores, local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    sc = spark.sparkContext
    where = sc._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(sc._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    store, where = _open(spark, path)
    return store.exists(where)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that executors mean the same place."""
    store, where = _open(spark, path)
    return store.makeQualified(where).toString()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    store, where = _open(spark, path)
    return [entry.getPath().getName() for entry in store.listStatus(where)] if store.exists(where) else []


def read_text(spark: SparkSession, path: str) -> str:
    store, where = _open(spark, path)
    stream = store.open(where)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears at once with all its text; an existing file is an error."""
    store, where = _open(spark, path)
    draft = where.suffix(".tmp")
    out = store.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if store.exists(where) or not store.rename(draft, where):
        raise FileExistsError(path)
