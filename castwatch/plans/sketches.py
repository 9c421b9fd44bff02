"""Approximate summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.operators import sketches as K
from castwatch.plans.store import stored_readings
from castwatch.sources import tables
from castwatch.functions import json as J
from castwatch.sources.collection import machine_id


def sensor_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p95 of each sensor per machine over stored readings."""
    return K.sensor_quantiles(stored_readings(spark, folder))


def distinct_machines_per_hour_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting machines per UTC hour of arrival."""
    raw = tables.metric_docs(spark, folder)
    rows = J.with_parsed(raw).select("created_on", machine_id(F.col(J.PARSED)).alias("id_machine"))
    return K.distinct_per_hour(rows)
