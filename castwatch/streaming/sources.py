"""Streaming reads of the fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castwatch.schemas import TABLES


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``folder`` as a file stream with its declared schema.

    New Parquet files landing as ``<name>.parquet*`` (a file, or a folder of
    part files) are picked up in arrival order.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet*")


def run(stream_writer, available_now: bool = True, trigger: str | None = None):
    """Start a configured ``DataStreamWriter``; with ``available_now`` process what exists and wait."""
    if available_now:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return stream_writer.trigger(processingTime=trigger or "10 seconds").start()
