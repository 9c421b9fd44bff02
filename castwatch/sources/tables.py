"""Read the fleet's Parquet tables with declared schemas.

Reading with an explicit schema avoids inference passes over large folders and
keeps column types stable when a folder holds files written by several jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwatch.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one of ``castwatch.schemas.TABLES``) from ``folder``."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def device_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_docs")


def device_export(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_export")


def metric_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_docs")


def failure_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "failure_labels")


def load_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_stats")
