"""Jobs over load statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwatch.operators import load_stats as LS
from castwatch.sources import tables


def load_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per bulk load: documents, bytes, elapsed time and rates."""
    return LS.throughput(tables.metric_docs(spark, folder))


def running_total(spark: SparkSession, folder: str, initial: int = 0) -> DataFrame:
    """Cumulative documents after each load, ordered by start time then load id."""
    return LS.running_total(load_throughput(spark, folder), initial)


def last_load_total(spark: SparkSession, folder: str) -> DataFrame:
    """The total a restarted loader continues from: newest statistics row, else 0."""
    return LS.last_total(tables.load_stats(spark, folder))


def resume_loader_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per loader origin, the total and time it resumes from."""
    return LS.resume_totals(tables.load_stats(spark, folder))
