"""File-system helpers for tables written by jobs (through Hadoop's FileSystem API).

Every path may live on any Hadoop-compatible store (HDFS, object stores, local
disk); only Spark's driver process touches metadata, never data.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def committed_versions(spark: SparkSession, table: str) -> list[str]:
    """Version folders of ``table`` whose write committed (holding ``_SUCCESS``), oldest first."""
    out = []
    for name in sorted(list_dirs(spark, table)):
        if name.startswith("v=") and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            out.append(name)
    return out


def write_version(df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder.

    A version becomes visible only when its write commits (Spark writes
    ``_SUCCESS`` last), so readers see either the old or the new table, never a
    mix, and a failed write leaves the previous version in place.
    """
    version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    folder = f"{table}/{version}"
    writer.parquet(folder)
    return folder


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """Read the newest committed version of ``table``."""
    versions = committed_versions(spark, table)
    if not versions:
        raise FileNotFoundError(f"no committed version of table {table}")
    return spark.read.parquet(f"{table}/{versions[-1]}")


def table_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The Parquet files of a table (a file or a folder of files), each with its length and time of change."""
    fs, hpath = _fs(spark, path)
    found, files = {}, fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath()
        if not name.getName().startswith(("_", ".")):
            found[name.toString()] = f"{status.getLen()} {status.getModificationTime()}"
    return found


def write_note(spark: SparkSession, place: str, note: dict) -> dict:
    """Keep a small description of the object stored at ``place``. A note appears whole or not at all."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fs, unfinished = _fs(spark, f"{place}/notes/_{name}")
    out = fs.create(unfinished)
    out.write(json.dumps(note).encode())
    out.close()
    fs.rename(unfinished, _fs(spark, f"{place}/notes/{name}")[1])
    return note


def read_note(spark: SparkSession, place: str) -> dict | None:
    """The newest description of the object stored at ``place``, or None."""
    fs, folder = _fs(spark, f"{place}/notes")
    if not fs.exists(folder):
        return None
    names = [s.getPath() for s in fs.listStatus(folder) if not s.getPath().getName().startswith("_")]
    if not names:
        return None
    opened = fs.open(max(names, key=lambda n: n.getName()))
    try:
        return json.loads(bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(opened)))
    finally:
        opened.close()
