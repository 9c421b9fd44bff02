"""Each machine's latest readings, kept by Spark's keyed state, with a timer that notices its silence.

A machine's state holds its readings of the last ``horizon`` plus ``lateness`` before its newest one. Ties stay
together, and if a stored reading turns out to have arrived earlier, what it had displaced is still there. Once the
whole stream has moved on by that time without word from a machine, its state is dropped and the silence reported.
State is as large as the reporting fleet, however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from castwatch.functions.time import interval_micros
from castwatch.operators.telemetry import latest_per_key

EXPIRED = "id_machine string, last_seen timestamp, expired_at timestamp"
KEYED_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LatestReadings(StatefulProcessor):
    """State of one machine: its recent readings, arrival times in microseconds."""

    def __init__(self, schema: T.StructType, window: int, horizon: int):
        self.schema, self.window, self.horizon = schema, window, horizon

    def init(self, handle) -> None:
        self.handle = handle
        self.readings = handle.getListState("readings", self.schema)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = {r[0]: r for r in self.readings.get()} if self.readings.exists() else {}
        for batch in rows:
            for row in batch[self.schema.names].astype(object).where(batch[self.schema.names].notna(), None).itertuples(index=False, name=None):
                if row[0] not in first or row[1] < first[row[0]][1]:
                    first[row[0]] = row
        newest = max(r[1] for r in first.values())
        self.readings.put([r for r in first.values() if r[1] >= newest - self.window])
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer[0] if isinstance(timer, tuple) else timer)
        self.handle.registerTimer(newest // 1000 + 1)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        newest = max(r[1] for r in self.readings.get())
        self.readings.clear()
        silent_since = timerValues.getCurrentWatermarkInMs() * 1000 + self.horizon
        yield pd.DataFrame({"id_machine": [key[0]], "last_seen": pd.to_datetime([newest], unit="us"), "expired_at": pd.to_datetime([silent_since], unit="us")})

    def close(self) -> None:
        pass


def keep_latest(readings: DataFrame, horizon: str = "10 seconds", lateness: str = "10 seconds") -> DataFrame:
    """Keep each machine's latest readings of a stream in state; returns the stream of machines that fell silent.

    ``readings`` has ``id``, ``created_on``, ``id_machine`` and any other columns, which are kept too. Rows
    without a machine are left out. ``current`` reads the state.
    """
    window = interval_micros(horizon) + interval_micros(lateness)
    rest = [f for f in readings.schema.fields if f.name not in ("id", "created_on", "id_machine")]
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("at", T.LongType()), *rest])
    rows = readings.filter("id_machine is not null").select("id", F.unix_micros("created_on").alias("at"), *[f.name for f in rest], "id_machine", "created_on")

    def recent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # What no state would keep needn't be sent to it, which matters for a busy machine's backlog.
        for batch in batches:
            yield batch[batch["at"] >= batch.groupby("id_machine")["at"].transform("max") - window]

    timed = rows.mapInPandas(recent, rows.schema).withWatermark("created_on", f"{window} microseconds")
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", KEYED_STATE)
    processor = LatestReadings(schema, window, interval_micros(horizon))
    return timed.groupBy("id_machine").transformWithStateInPandas(processor, EXPIRED, "Append", "EventTime")


def current(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Each machine's latest readings in the state of a stream of ``keep_latest``: ties all kept, silent machines gone."""
    state = spark.read.format("statestore").option("stateVarName", "readings").load(checkpoint)
    rows = state.select(F.col("key.id_machine").alias("id_machine"), "list_element.*")
    return latest_per_key(rows.withColumn("created_on", F.timestamp_micros("at")).drop("at"))
