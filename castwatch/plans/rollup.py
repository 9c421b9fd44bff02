"""Hourly sensor statistics, kept as a stored table that follows each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.operators import telemetry as T
from castwatch.plans.storage import fresh_path
from castwatch.sources import tables
from castwatch.sources.layout import append_new_metrics, read_collection, read_decision

HOUR = 3600
COLUMNS = ["id_machine", "hour", "sensor", "readings", "minimum", "maximum", "mean"]
STORED = "id_machine string, hour timestamp, sensor string, readings long, minimum double, maximum double, mean double, range long"


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The statistics stored under ``path``. A row without a machine marks an hour that lost all its readings."""
    return spark.read.schema(STORED).parquet(f"{path}/hours").filter("id_machine is not null").select(*COLUMNS)


def add_load(spark: SparkSession, load: DataFrame, path: str, staging: str | None = None) -> DataFrame:
    """Add a load of raw readings to the rollup under ``path`` and return the statistics.

    Readings are stored in hourly ranges, each id at its earliest arrival. Only hours that gain or lose a
    reading are computed again, from their own ranges, so loads may come in any order or twice. A load
    that failed half-way is completed by repeating it with the same ``staging`` folder.
    """
    staging = staging or fresh_path(spark, "rollup-load")
    append_new_metrics(spark, load, f"{path}/readings", HOUR, staging)
    hours = read_decision(spark, staging).select("time_bucket").distinct()
    # One row for each hour, so this side stays small whatever the load's size.
    touched = read_collection(spark, f"{path}/readings", sensors=True).join(F.broadcast(hours), "time_bucket", "left_semi")
    found = T.hourly_statistics(touched).withColumn("range", F.unix_seconds("hour"))
    # Overwriting replaces only hours that get rows, so each touched hour also gets a row without a machine.
    marks = hours.select(F.col("time_bucket").alias("range"))
    rows = found.unionByName(marks, allowMissingColumns=True).repartition("range", F.xxhash64("id_machine") % 8)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("range").parquet(f"{path}/hours")
    return read_rollup(spark, path)


def hourly_sensor_rollup(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Count, least, greatest and mean value of each machine's sensors by hour of arrival, as stored."""
    return add_load(spark, tables.metric_docs(spark, folder), path or fresh_path(spark, "hourly-rollup"))
