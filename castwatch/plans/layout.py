"""Jobs that store the metrics collection and lay it out by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwatch.plans.storage import fresh_path
from castwatch.sources import layout, tables
from castwatch.sources.collection import collection


def append_metrics(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Append every reading row to a stored collection, first arrival per id."""
    target = path or fresh_path(spark, "metrics_collection")
    return layout.append_metrics(spark, tables.metric_docs(spark, folder), target)


def partition_metrics_by_time(spark: SparkSession, folder: str, path: str | None = None,
                              interval_seconds: int = 60) -> DataFrame:
    """Rewrite the collection into one-minute arrival ranges under a new folder."""
    target = path or fresh_path(spark, "metrics_by_minute")
    stored = collection(tables.metric_docs(spark, folder), interval_seconds)
    out = layout.partition_by_time(spark, stored, target, interval_seconds)
    return out.select("id", "created_on", "id_machine", "time_bucket")


def cluster_metrics_by_time_device(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Rewrite the time-partitioned collection sorted newest first, then by machine."""
    partitioned = fresh_path(spark, "metrics_by_minute")
    stored = collection(tables.metric_docs(spark, folder))
    by_time = layout.partition_by_time(spark, stored, partitioned)
    target = path or fresh_path(spark, "metrics_clustered")
    out = layout.cluster_by_time_device(spark, by_time, target)
    return out.select("id", "created_on", "id_machine", "time_bucket")
