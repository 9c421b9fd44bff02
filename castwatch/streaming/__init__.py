"""Structured Streaming jobs: ingest, latest readings with expiry, map layers,
load statistics and per-minute counts, each surviving stops and restarts.

Each job below reads the reading table of ``folder`` as a file stream, runs
until everything available is processed (``availableNow``) and returns the
table it maintains; the same pipelines run continuously with a processing-time
trigger (every 10 seconds by default) through :class:`FleetStream` and
:func:`count_minutes`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.operators import devices as D
from castwatch.operators import load_stats as LS
from castwatch.operators import scoring as S
from castwatch.operators import telemetry as T
from castwatch.plans.storage import fresh_path
from castwatch.sources import tables
from castwatch.sources.layout import read_collection
from castwatch.streaming.minute_counts import count_minutes, minute_counts
from castwatch.streaming.pipeline import FleetStream
from castwatch.streaming.sources import stream_table


def _registered(spark: SparkSession, folder: str) -> DataFrame:
    return D.roster(tables.device_docs(spark, folder)).filter("id_machine is not null").distinct()


def stream_ingest_metrics(spark: SparkSession, folder: str, root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the reading table as a stream into the time-partitioned collection (plus rejects)."""
    fleet = FleetStream(root or fresh_path(spark, "fleet_stream"), registered=lambda: _registered(spark, folder),
                        stages={"ingest"})
    fleet.start(spark, stream_table(spark, folder, "metric_docs", max_files_per_trigger))
    return read_collection(spark, fleet.collection)


def stream_latest_per_device(spark: SparkSession, folder: str, root: str | None = None,
                             horizon: str = "10 seconds", lateness: str = "10 seconds") -> DataFrame:
    """Each machine's latest readings kept current, plus one ``expired`` row for each time a machine fell silent."""
    fleet = FleetStream(root or fresh_path(spark, "fleet_stream"), stages={"ingest"})
    fleet.start(spark, stream_table(spark, folder, "metric_docs"))
    fleet.follow(fleet.readings(spark).select("id", "created_on", "id_machine"), horizon, lateness)
    current = fleet.latest(spark).select("id_machine", "id", "created_on", F.lit("current").alias("status"))
    expired = fleet.silences(spark).select("id_machine", F.col("last_seen").alias("created_on"), F.lit("expired").alias("status"), "expired_at")
    return current.unionByName(expired, allowMissingColumns=True)


def located_scores(readings: DataFrame, points: DataFrame, model: PipelineModel) -> DataFrame:
    """Readings with their machine's place and the model's prediction; also of a stream."""
    located = D.lookup_on_write(T.flatten(readings, keep=["id", "created_on"]), points)
    return S.score(located, model).select("id", "created_on", "id_machine", "lon", "lat", "prediction", "prediction_probability")


def stream_load_statistics(spark: SparkSession, folder: str, root: str | None = None,
                           origin: str = "device_metrics", max_files_per_trigger: int | None = None) -> DataFrame:
    """One statistics row per ingested micro-batch, the total resuming from the stored statistics."""
    resume = LS.resume_totals(tables.load_stats(spark, folder)).filter(F.col("origin") == origin).first()
    initial = resume["resume_total"] if resume else 0
    fleet = FleetStream(root or fresh_path(spark, "fleet_stream"), origin=origin, initial_total=initial,
                        stages={"ingest", "statistics"})
    fleet.start(spark, stream_table(spark, folder, "metric_docs", max_files_per_trigger))
    return fleet.statistics(spark)


def stream_minute_counts(spark: SparkSession, folder: str, root: str | None = None,
                         lateness: str = "10 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, distinct readings and distinct machines per one-minute arrival window, kept by a stream."""
    state = root or fresh_path(spark, "minute_counts")
    count_minutes(spark, stream_table(spark, folder, "metric_docs", max_files_per_trigger), state,
                  f"{state}/checkpoint", lateness)
    return minute_counts(spark, state)


__all__ = [
    "FleetStream", "located_scores", "count_minutes", "minute_counts", "stream_table",
    "stream_ingest_metrics", "stream_latest_per_device",
    "stream_load_statistics", "stream_minute_counts",
]
