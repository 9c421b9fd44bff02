"""Stored layout of the metrics collection: append, time partitioning, clustering.

The collection is Parquet partitioned by ``time_bucket`` (epoch seconds of the
one-minute arrival range). Recent-window queries add a ``time_bucket`` bound,
so folders outside the window are never listed, and rows are sorted by arrival
time (newest first) and machine inside each range so Parquet row-group
statistics let readers skip data for a machine or a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castwatch.plans.storage import bounded_broadcast, fresh_path
from castwatch.schemas import COLLECTION, DEFAULT_BUCKET_SECONDS, PARTITION_FLOOR, SENSORS
from castwatch.sources.collection import first_arrivals, to_collection_rows
from castwatch.sources.storage import path_exists

STORED = [f.name for f in COLLECTION.fields]
DOCUMENT = [name for name in STORED if name not in SENSORS]
# Appends of up to so many readings look their ids up by Parquet's statistics and Bloom filters.
LOOKUP_IDS = 10_000
DECISION = T.StructType(COLLECTION.fields + [T.StructField("_superseded", T.BooleanType())])


def _newest_first() -> list[Column]:
    return [F.col("time_bucket"), F.desc("created_on"), F.asc_nulls_last("id_machine")]


def read_collection(spark: SparkSession, path: str, sensors: bool = False, ranges: list[str] | None = None) -> DataFrame:
    """Read a stored collection with its declared schema (``time_bucket`` stays BIGINT); ``sensors`` adds the 12 sensor columns.

    ``ranges`` gives the paths of the range folders to read; others are not even listed.
    A row without an id marks a range whose readings all moved to earlier ranges; it is no reading.
    """
    reader = spark.read.schema(COLLECTION).option("basePath", path)
    return reader.parquet(*(ranges or [path])).filter("id is not null").select(*(STORED if sensors else DOCUMENT))


def stored_copies(spark: SparkSession, path: str, ids: DataFrame) -> DataFrame:
    """``id``, ``created_on`` and ``time_bucket`` of the stored readings that have one of ``ids``.

    The few ids of a regular load are stated in the filter, so that Parquet skips the row groups that can't hold
    them. With more, only the id, time and range columns are read, and stored rows never shuffle.
    """
    keys = read_collection(spark, path).select("id", "created_on", "time_bucket")
    few = [r["id"] for r in ids.select("id").distinct().limit(LOOKUP_IDS + 1).collect()]
    if len(few) <= LOOKUP_IDS:
        return keys.filter(F.col("id").isin(few))
    return keys.join(bounded_broadcast(ids.select("id").distinct()), "id", "left_semi")


def read_decision(spark: SparkSession, staging: str) -> DataFrame:
    """What an append decided: rows added, and rows taken out of their ranges (``_superseded``)."""
    return spark.read.schema(DECISION).parquet(f"{staging}/append")


def _write(df: DataFrame, path: str, mode: str, clustered: bool = True, ranged: bool = True) -> None:
    # Parquet INT96 timestamps carry no min/max statistics; write microseconds.
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    if ranged:
        # Contiguous time per task: each range folder gets few files, and one
        # busy minute is still split across tasks.
        df = df.repartitionByRange(*_newest_first(), "id")
    if clustered:
        df = df.sortWithinPartitions(*_newest_first())
    (
        df.write.mode(mode)
        .option("maxRecordsPerFile", 1_000_000)
        .option("compression", "zstd")  # documents take about half of what they take with Spark's default
        .option("parquet.bloom.filter.enabled#id", "true")
        .option("parquet.bloom.filter.fpp#id", "0.00001")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .partitionBy("time_bucket")
        .parquet(path)
    )


def decide_append(spark: SparkSession, batch: DataFrame, path: str | None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """What appending ``batch`` to the collection at ``path`` (None: a new one) adds, and which stored rows it supersedes (``_superseded``).

    Documents are only ever the left side of an outer join. Spark broadcasts the right one, so they never pass through the driver.
    """
    incoming = to_collection_rows(first_arrivals(batch), bucket_seconds).filter("id is not null and created_on is not null")
    added = F.lit(False).alias("_superseded")
    if path is None:
        return incoming.select(*STORED, added)
    stored_keys = stored_copies(spark, path, batch)
    known = stored_keys.groupBy("id").agg(F.min("created_on").alias("_stored"))
    to_append = incoming.join(known, "id", "left").filter("_stored is null or created_on < _stored")
    arrivals = stored_keys.select("id", "created_on").unionByName(batch.select("id", "created_on"))
    first = arrivals.groupBy("id").agg(F.min("created_on").alias("_first"))
    superseded = stored_keys.join(first, "id").filter("created_on > _first")
    return to_append.select(*STORED, added).unionByName(
        superseded.select("id", "created_on", "time_bucket", F.lit(True).alias("_superseded")), allowMissingColumns=True
    )


def append_metrics(spark: SparkSession, batch: DataFrame, path: str,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Append a batch of raw readings to the collection at ``path``; return the collection.

    See :func:`append_new_metrics`, which also returns the rows that were added.
    """
    append_new_metrics(spark, batch, path, bucket_seconds)
    return read_collection(spark, path)


def append_new_metrics(spark: SparkSession, batch: DataFrame, path: str,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS, staging: str | None = None) -> DataFrame:
    """Append a batch of raw readings to the collection at ``path``; return the added rows.

    The collection keeps each id's earliest arrival. New ids are appended; ids
    already stored at an earlier or equal time are skipped, so replays and
    reruns add nothing. If the batch holds an earlier arrival of a stored id
    (loads appended out of order), the ranges holding the later copy are
    rewritten without it, so any order of loads gives the same collection.

    The decision (rows to add, rows superseded) is written to ``staging``
    before the collection changes. Passing the same ``staging`` folder for a
    retried batch reuses that decision, so a retry after a failure at any
    point returns the same rows and leaves the collection as one run would.
    """
    exists = path_exists(spark, path)
    if not exists and staging is None:
        # A first load: nothing stored can be superseded and the write commits
        # atomically, so no decision needs recording before it.
        _write(to_collection_rows(first_arrivals(batch), bucket_seconds), path, "error")
        return read_collection(spark, path, sensors=True)
    staging = staging or fresh_path(spark, "append-staging")
    if not path_exists(spark, f"{staging}/append/_SUCCESS"):
        # One write holds both halves of the decision; its commit marks it complete.
        decide_append(spark, batch, path if exists else None, bucket_seconds).write.mode("overwrite").parquet(f"{staging}/append")
    staged = read_decision(spark, staging)
    staged_append = staged.filter(~F.col("_superseded")).select(*STORED)
    staged_superseded = staged.filter("_superseded").select("id", "created_on", "time_bucket")

    pending = staged_append
    if exists:
        already = stored_copies(spark, path, staged_append).select("id", "created_on")
        pending = staged_append.join(already, ["id", "created_on"], "left_anti").select(*STORED)
    _write(pending, path, "append" if exists else "error")
    if staged_superseded.limit(1).count():
        buckets = staged_superseded.select("time_bucket").distinct()
        affected = read_collection(spark, path, sensors=True).join(buckets, "time_bucket", "left_semi")
        kept = affected.join(staged_superseded.select("id", "created_on"), ["id", "created_on"], "left_anti")
        # Overwriting replaces only ranges that get rows, so each rewritten range also gets a row without an id.
        marks = buckets.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in COLLECTION.fields if f.name != "time_bucket"], "time_bucket")
        kept = kept.select(*STORED).unionByName(marks)
        rewrite_path = fresh_path(spark, "append-rewrite")
        kept.write.parquet(rewrite_path)
        rewrite = spark.read.schema(COLLECTION).parquet(rewrite_path).select(*STORED)
        (
            rewrite.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("time_bucket")
            .parquet(path)
        )
    return staged_append


def partition_by_time(spark: SparkSession, collection: DataFrame, path: str,
                      interval_seconds: int = DEFAULT_BUCKET_SECONDS, floor: str = PARTITION_FLOOR,
                      tasks: int | None = None) -> DataFrame:
    """Rewrite a collection into ``interval_seconds`` ranges under a new folder ``path``.

    Rows before ``floor`` share one range just below it. Rows are range-
    partitioned on ``(time_bucket, created_on, id)`` so each task writes a few
    contiguous ranges and one busy minute is still split across tasks.
    """
    from castwatch.sources.collection import time_bucket

    rows = collection.withColumn("time_bucket", time_bucket("created_on", interval_seconds, floor))
    ranged = rows.repartitionByRange(tasks, "time_bucket", "created_on", "id") if tasks else rows
    _write(ranged.select(*STORED), path, "error", clustered=False, ranged=not tasks)
    return read_collection(spark, path, sensors=True)


def cluster_by_time_device(spark: SparkSession, collection: DataFrame, path: str,
                           tasks: int | None = None) -> DataFrame:
    """Rewrite a time-partitioned collection so each range is sorted newest first, then by machine.

    Tasks take contiguous stretches of that same order, so it also holds from one
    file of a range to the next; row groups are narrow in ``created_on`` and
    ``id_machine``, and readers skip by their statistics.
    """
    rows = collection.select(*STORED)
    ranged = rows.repartitionByRange(tasks, *_newest_first(), "id") if tasks else rows
    _write(ranged, path, "error", clustered=True, ranged=not tasks)
    return read_collection(spark, path, sensors=True)
