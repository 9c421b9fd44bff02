"""Keep the fleet store up to date, so that map calls build nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.plans.devices import refresh_registrations
from castwatch.plans.scoring import refresh_model
from castwatch.plans.store import refresh_readings


def refresh_fleet_store(spark: SparkSession, folder: str) -> DataFrame:
    """Take new readings, changed device documents and new verdicts into the store; one row for each stored object.

    ``rows`` counts stored readings, machines of the clean device table and labelled readings; ``newest`` is the newest
    arrival, registration and verdict among them. Only what new data changed is built again.
    """
    notes = {"readings": refresh_readings(spark, folder), "devices": refresh_registrations(spark, folder), "model": refresh_model(spark, folder)}
    found = spark.createDataFrame([(name, note["rows"], note["newest"]) for name, note in notes.items()], "object string, rows long, micros long")
    return found.select("object", "rows", F.timestamp_micros("micros").alias("newest"))
