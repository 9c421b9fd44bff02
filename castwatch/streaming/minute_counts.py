"""Per-minute arrival counts maintained as readings stream in, exactly.

Each micro-batch contributes, per one-minute window of ``created_on``: its row
count, and the (window, reading id) and (window, machine) pairs not already
recorded by earlier batches. A window's readings and machines are then plain
counts of recorded pairs, so the totals are exact distinct counts without any
task holding a whole window. Rows older than the watermark (the greatest
arrival seen by earlier batches minus ``lateness``) are dropped.

State is stored under ``slice=<epoch hour>/batch=<id>`` folders and written
with dynamic partition overwrite: a replayed batch rewrites exactly its own
partitions, and a batch reads only the hours its windows fall in, so its cost
does not grow with the length of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castwatch.functions import json as J
from castwatch.functions.time import floor_to, interval_micros
from castwatch.sources.collection import machine_id
from castwatch.sources.storage import list_dirs, path_exists
from castwatch.streaming.sources import run
from castwatch.streaming.state import latest_batch, write_batch

COUNTS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("rows", T.LongType())]
)
PAIRS = T.StructType(
    [T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType()),
     T.StructField("key", T.StringType())]
)
CLOCK = T.StructType([T.StructField("max_created_on", T.TimestampType())])


# Width of the state folders: one folder per hour of windows.
SLICE_SECONDS = 3600


def _write_partitions(df: DataFrame, table: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slice", "batch")
        .parquet(table)
    )


def _read_slices(spark: SparkSession, table: str, schema: T.StructType, slices: list[int],
                 before: int) -> DataFrame:
    """Rows recorded in ``slices`` by batches below ``before`` (only those folders are listed)."""
    stored = {name for name in list_dirs(spark, table) if name.startswith("slice=")}
    paths = [f"{table}/slice={w}" for w in slices if f"slice={w}" in stored]
    full = T.StructType(schema.fields + [T.StructField("slice", T.LongType()), T.StructField("batch", T.LongType())])
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", table).parquet(*paths).filter(F.col("batch") < before)


def count_minutes(spark: SparkSession, stream: DataFrame, state: str, checkpoint: str, lateness: str = "10 minutes",
                  available_now: bool = True, trigger: str = "10 seconds"):
    """Start the counting query over raw reading rows; state lives under ``state``."""
    late_us = interval_micros(lateness)

    def write(batch: DataFrame, batch_id: int) -> None:
        clock = latest_batch(spark, f"{state}/clock", CLOCK, before=batch_id)
        seen = None if clock is None else clock.first()["max_created_on"]
        rows = batch.withColumn("window_start", floor_to("created_on", 60))
        if seen is not None:
            watermark = F.timestamp_micros(F.unix_micros(F.lit(seen)) - F.lit(late_us))
            rows = rows.filter(F.col("created_on") >= watermark)
        rows = J.with_parsed(rows).withColumn("id_machine", machine_id(F.col(J.PARSED))).drop(J.PARSED)
        slice_of = F.floor(F.unix_seconds("window_start") / SLICE_SECONDS) * SLICE_SECONDS
        rows = rows.withColumn("slice", slice_of.cast("long")).persist()
        try:
            now = rows.agg(F.max("created_on")).first()[0]
            newest = max([t for t in (seen, now) if t is not None], default=None)
            slices = [r["slice"] for r in rows.select("slice").distinct().collect()]
            tag = F.lit(batch_id).cast("long").alias("batch")
            counts = rows.groupBy("window_start", "slice").agg(F.count(F.lit(1)).alias("rows")).select(
                "window_start", "rows", "slice", tag
            )
            pairs = (
                rows.select("window_start", "slice", F.lit("id").alias("kind"), F.col("id").alias("key"))
                .unionByName(
                    rows.filter(F.col("id_machine").isNotNull()).select(
                        "window_start", "slice", F.lit("machine").alias("kind"), F.col("id_machine").alias("key")
                    )
                )
                .distinct()
            )
            known = _read_slices(spark, f"{state}/pairs", PAIRS, slices, batch_id)
            keys = ["window_start", "kind", "key"]
            new_pairs = pairs.join(known.select(*keys), keys, "left_anti")
            if slices:
                _write_partitions(counts, f"{state}/counts")
                _write_partitions(new_pairs.select("window_start", "kind", "key", "slice", tag), f"{state}/pairs")
            write_batch(spark.createDataFrame([(newest,)], CLOCK), f"{state}/clock", batch_id)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run(writer, available_now, trigger)


def minute_counts(spark: SparkSession, state: str) -> DataFrame:
    """The current per-minute table: window_start, rows, readings, machines."""
    def read(table, schema):
        full = T.StructType(schema.fields + [T.StructField("slice", T.LongType()), T.StructField("batch", T.LongType())])
        if not path_exists(spark, table):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(table)

    counts = read(f"{state}/counts", COUNTS).groupBy("window_start").agg(F.sum("rows").alias("rows"))
    pairs = read(f"{state}/pairs", PAIRS).groupBy("window_start").agg(
        F.count_if(F.col("kind") == "id").alias("readings"),
        F.count_if(F.col("kind") == "machine").alias("machines"),
    )
    return counts.join(pairs, "window_start", "left").select(
        "window_start",
        F.col("rows").cast("long").alias("rows"),
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("machines", F.lit(0)).cast("long").alias("machines"),
    )
