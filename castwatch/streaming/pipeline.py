"""The fleet stream: one ``foreachBatch`` pipeline over arriving reading documents.

Stages, each optional and each exactly-once per micro-batch id:

* ingest: append first arrivals to the time-partitioned collection and write
  the batch's rejects with their reasons;
* statistics: one load-statistics row per micro-batch with a running total
  that resumes from the stored rows after a restart.

What a batch added to the collection can be read as a stream again: ``FleetStream.readings``. From
it, ``FleetStream.follow`` keeps each machine's latest readings, or the map, in Spark's keyed state.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castwatch.operators import load_stats as LS
from castwatch.operators import quality as Q
from castwatch.plans.storage import bounded_broadcast
from castwatch.sources.layout import DECISION, STORED, append_new_metrics
from castwatch.streaming.latest import EXPIRED, current, keep_latest
from castwatch.streaming.sources import run
from castwatch.streaming.state import latest_batch, read_batches, write_batch

STATS = T.StructType(
    [T.StructField("time", T.TimestampType()), T.StructField("origin", T.StringType()),
     T.StructField("docs", T.LongType()), T.StructField("bytes", T.LongType()),
     T.StructField("elapsed_seconds", T.DoubleType()), T.StructField("docsPerSecond", T.DoubleType()),
     T.StructField("megaBytesPerSecond", T.DoubleType()), T.StructField("total", T.LongType())]
)


@dataclass
class FleetStream:
    """Where the stream keeps its tables, and which stages run."""

    root: str
    # Machine ids of device documents (for rejects), or a function that reads them anew for each batch.
    registered: DataFrame | Callable[[], DataFrame] | None = None
    origin: str = "device_metrics"
    initial_total: int = 0
    stages: set = field(default_factory=lambda: {"ingest"})

    def _known(self) -> DataFrame:
        """The machine ids registered by now, size-checked for broadcast in each batch."""
        registered = self.registered() if callable(self.registered) else self.registered
        return bounded_broadcast(registered.select("id_machine").distinct())

    @property
    def collection(self) -> str:
        return f"{self.root}/collection"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        batch = batch.persist()
        try:
            staging = f"{self.table('appended')}/batch={batch_id:020d}"
            append_new_metrics(spark, batch, self.collection, staging=staging)
            if "ingest" in self.stages and self.registered is not None:
                write_batch(Q.quarantine(batch, self._known(), checked=True), self.table("rejects"), batch_id)
            if "statistics" in self.stages:
                self._statistics(spark, batch, batch_id, started)
        finally:
            batch.unpersist()

    def _statistics(self, spark: SparkSession, batch: DataFrame, batch_id: int, started: float) -> None:
        before = latest_batch(spark, self.table("statistics"), STATS, before=batch_id)
        prior = None if before is None else before.agg(F.max("total")).first()[0]
        base = self.initial_total if prior is None else prior
        size = batch.agg(
            F.count(F.lit(1)).alias("docs"), F.sum(F.octet_length("json_document")).cast("long").alias("bytes")
        ).first()
        elapsed = time.time() - started
        docs, nbytes = size["docs"], size["bytes"] or 0
        row = (
            None, self.origin, docs, nbytes, elapsed,
            docs / elapsed if elapsed > 0 else None,
            nbytes / float(LS.MIB) / elapsed if elapsed > 0 else None,
            base + docs,
        )
        stats = spark.createDataFrame([row], STATS).withColumn("time", F.current_timestamp())
        write_batch(stats, self.table("statistics"), batch_id)

    def start(self, spark: SparkSession, stream: DataFrame, checkpoint: str | None = None,
              available_now: bool = True, trigger: str = "10 seconds"):
        """Start the streaming query over raw reading rows; returns it (finished if ``available_now``)."""
        writer = stream.writeStream.foreachBatch(lambda b, i: self.process(spark, b, i)).option(
            "checkpointLocation", checkpoint or self.table("checkpoint")
        )
        return run(writer, available_now, trigger)

    def readings(self, spark: SparkSession) -> DataFrame:
        """The readings that the collection took in, each once, as a stream with their sensors."""
        added = spark.readStream.schema(DECISION).parquet(f"{self.table('appended')}/*/append")
        return added.filter("not _superseded").select(*STORED)

    def follow(self, readings: DataFrame, horizon: str = "10 seconds", lateness: str = "10 seconds",
               available_now: bool = True, trigger: str = "10 seconds"):
        """Keep the latest of ``readings`` (see :func:`keep_latest`) for each machine; returns the streaming query."""
        silent = keep_latest(readings, horizon, lateness).writeStream.format("parquet").option("path", self.table("silences"))
        return run(silent.option("checkpointLocation", self.table("latest")), available_now, trigger)

    # Readers of the maintained tables.
    def latest(self, spark: SparkSession) -> DataFrame:
        """The latest readings of the machines that still report, with the columns that were followed."""
        return current(spark, self.table("latest"))

    def silences(self, spark: SparkSession) -> DataFrame:
        """When machines fell silent: last reading and time of notice."""
        return spark.read.schema(EXPIRED).parquet(self.table("silences"))

    def rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(
            [T.StructField("id", T.StringType()), T.StructField("created_on", T.TimestampType()),
             T.StructField("load_id", T.LongType()), T.StructField("reason", T.StringType()),
             T.StructField("json_document", T.StringType())]
        )
        return read_batches(spark, self.table("rejects"), schema).drop("batch")

    def statistics(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.table("statistics"), STATS)
