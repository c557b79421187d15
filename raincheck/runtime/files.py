"""Directory listing and small metadata file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_matching_names(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted names in `parent` that match a glob, or `[]` if `parent` is missing."""
    fs, glob = resolve_hadoop_path(spark, f"{parent}/{pattern}")
    statuses = fs.globStatus(glob)
    if not statuses:
        return []
    # Join the paths in the JVM to avoid a Py4J round trip for each entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    return sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:])


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically, raising `FileExistsError` if it already exists."""
    fs, path = resolve_hadoop_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.getParent()}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise (FileExistsError if fs.exists(path) else OSError)(
            f"could not write {location}"
        )


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
