"""Jobs over sensor readings: typing, recency, current view, history, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.functions.time import ceil_to, interval_micros
from castwatch.operators import devices as D
from castwatch.operators import telemetry as T
from castwatch.plans.storage import bounded_broadcast, fresh_path
from castwatch.plans.store import last_arrival, recent_readings, stored_readings
from castwatch.schemas import DEFAULT_HORIZON
from castwatch.sources import tables
from castwatch.sources.collection import to_collection_rows
from castwatch.sources.storage import path_exists, read_latest, write_version


def flatten_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading as ``id_machine`` and 12 typed sensors (one rename)."""
    return T.flatten(tables.metric_docs(spark, folder))


def conform_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading cast to its 14 declared fields, keeping id, arrival and load."""
    return T.conform(tables.metric_docs(spark, folder))


def recent_window(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Reading rows that arrived within ``horizon`` before ``as_of`` (no upper bound)."""
    return T.recent(tables.metric_docs(spark, folder), as_of, horizon).select("id", "created_on", "load_id")


def last_seen_per_device(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Latest arrival per machine among recent reading rows."""
    rows = T.recent(tables.metric_docs(spark, folder), as_of, horizon)
    return T.last_seen(to_collection_rows(rows.select("id", "created_on", "load_id", "json_document")))


def latest_per_device(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Per machine, the recent stored readings at its latest arrival (ties all kept)."""
    latest = T.latest_per_key(recent_readings(spark, folder, as_of, horizon))
    return latest.select("id", "id_machine", "created_on")


def current_metrics(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """The current-readings view: each recent machine's latest reading as 13 typed columns."""
    latest = T.latest_per_key(recent_readings(spark, folder, as_of, horizon))
    return T.flatten(latest)


def current_metrics_at_last_arrival(spark: SparkSession, folder: str, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """The current-readings view as of the newest stored arrival, for replaying recorded data.

    A redelivered document isn't stored again, so its later arrivals don't move the clock.
    """
    return current_metrics(spark, folder, last_arrival(spark, folder), horizon)


def current_metrics_history(spark: SparkSession, folder: str, horizon: str = DEFAULT_HORIZON,
                            step_seconds: int = 60) -> DataFrame:
    """The current view replayed at every minute of the recorded period.

    Each stored reading is attached to the minutes whose window holds it (one
    when the horizon is shorter than a minute), then the latest readings per
    ``(minute, machine)`` are kept.
    """
    stored = stored_readings(spark, folder).select("id", "id_machine", "created_on")
    return replay(stored, horizon, step_seconds).select("as_of", "id", "id_machine", "created_on")


def replay(stored: DataFrame, horizon: str = DEFAULT_HORIZON, step_seconds: int = 60) -> DataFrame:
    """The rows of a collection that the current view showed at each step, with ``as_of`` added."""
    last = None
    if interval_micros(horizon) >= step_seconds * 1_000_000:
        # Windows longer than a step can reach past the recorded period; cap them.
        end = stored.agg(F.max("created_on").alias("m")).select(ceil_to("m", step_seconds)).first()[0]
        last = F.lit(end).cast("timestamp")
    windows = T.history_windows(stored, horizon, step_seconds, last)
    return T.latest_per_window(windows)


def machine_dropouts(spark: SparkSession, folder: str, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Silences longer than ``horizon`` between consecutive arrivals of each machine."""
    return T.dropouts(stored_readings(spark, folder), horizon)


def unregistered_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Machine ids that send readings but match no device document exactly."""
    active = T.activity(stored_readings(spark, folder))
    registered = D.roster(tables.device_docs(spark, folder)).filter("id_machine is not null").distinct()
    return active.join(bounded_broadcast(registered), "id_machine", "left_anti")


UPSERT_COLUMNS = ["id_machine", "id", "created_on"]


def merge_latest(state: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge readings into a current-state table: per machine, the readings at its greatest time.

    A later reading replaces the machine's rows, an equal one joins them, an
    earlier one is ignored; merging the same rows twice changes nothing.
    """
    union = rows if state is None else state.unionByName(rows)
    return T.latest_per_key(union.dropDuplicates(["id"]))


def upsert_loads(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Merge ``rows`` (flattened collection rows) into the stored state table at ``table``."""
    state = read_latest(spark, table) if path_exists(spark, table) else None
    write_version(merge_latest(state, rows), table)
    return read_latest(spark, table)


def upsert_current_readings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Current-state table of each machine's latest readings, merged from every load.

    The merge is associative, commutative and idempotent, so merging all loads
    in one step gives the table that merging them one by one in load order
    gives, and a rerun leaves it unchanged.
    """
    target = table or fresh_path(spark, "current_readings")
    stored = stored_readings(spark, folder)
    rows = T.flatten(stored.filter(F.col("id_machine").isNotNull()), keep=["id", "created_on"])
    rows = rows.select("id_machine", "id", "created_on", *[c for c in rows.columns if c not in UPSERT_COLUMNS])
    upsert_loads(spark, target, rows)
    return read_latest(spark, target)
