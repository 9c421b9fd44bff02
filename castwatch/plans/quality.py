"""Data-quality jobs over reading documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.operators import devices as D
from castwatch.operators import drift
from castwatch.operators import quality as Q
from castwatch.plans.storage import bounded_broadcast, fresh_path
from castwatch.plans.store import stored_readings
from castwatch.sources import tables


def registered_machines(spark: SparkSession, folder: str) -> DataFrame:
    return D.roster(tables.device_docs(spark, folder)).filter("id_machine is not null").distinct()


def quarantine_bad_readings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Reading rows that cannot be scored or located, with the first reason; stored with the raw document."""
    target = path or fresh_path(spark, "quarantine")
    bad = Q.quarantine(tables.metric_docs(spark, folder), registered_machines(spark, folder))
    bad.write.mode("error").partitionBy("reason").parquet(target)
    return spark.read.schema(bad.schema).parquet(target).select("id", "created_on", "load_id", "reason")


def malformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored reading rows that are not JSON objects or whose id disagrees with ``_id``."""
    return Q.malformed(tables.metric_docs(spark, folder))


def sensor_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each sensor field arrives, over all JSON-object reading documents."""
    return Q.sensor_profile(tables.metric_docs(spark, folder))


def model_input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For each hour and sensor, how far the readings have moved from those that technicians judged.

    ``distance`` is 0 if both hold the same values in the same proportions, and 1 if all values of one lie below the
    other's. A growing distance says that the failure model should be fitted again.
    """
    judged = tables.failure_labels(spark, folder).select(F.col("reading_id").alias("id"), F.lit(True).alias("judged")).distinct()
    readings = stored_readings(spark, folder).join(bounded_broadcast(judged), "id", "left")
    values = drift.sensor_values(readings, F.coalesce("judged", F.lit(False)))
    path = fresh_path(spark, "sensor_values")
    # Equal values of a sensor share a part. The parts are written, as they could be cut elsewhere if computed again.
    values.repartitionByRange("sensor", "value").withColumn("part", F.spark_partition_id()).write.parquet(path)
    return drift.distances(spark.read.parquet(path))
