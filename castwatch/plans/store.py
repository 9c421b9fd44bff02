"""The fleet store: what map calls need of a folder's tables, kept at fixed places between sessions.

Each object lies under the session's shared folder, in a place named after the data folder, with a note of
the files it was built from. Before an object is used, the files are compared with the note: nothing is built
if they are the same, and new reading files are appended to the collection as one more load. Files are
listed, not read. Refreshes of one store must not run at the same time.
"""

from __future__ import annotations

import datetime as dt
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.functions.time import as_of_bound
from castwatch.operators import telemetry as T
from castwatch.plans.storage import fresh_path, shared_root
from castwatch.schemas import COLLECTION, DEFAULT_BUCKET_SECONDS, DEFAULT_HORIZON, METRIC_DOCS
from castwatch.sources.layout import append_new_metrics, read_collection, read_decision
from castwatch.sources.storage import path_exists, read_note, table_files, write_note
from castwatch.sources.tables import table_path

# A window over at most so many time ranges reads their folders without listing any other.
NAMED_RANGES = 120


def place(spark: SparkSession, folder: str, name: str) -> str:
    """Where the store keeps object ``name`` of ``folder``."""
    return f"{shared_root(spark)}/fleet-{sha256(folder.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def source_files(spark: SparkSession, folder: str, *names: str) -> dict[str, str]:
    return {path: state for name in names for path, state in table_files(spark, table_path(folder, name)).items()}


def refresh_readings(spark: SparkSession, folder: str) -> dict:
    """Bring the stored readings up to date and return their note: table, number of rows and newest arrival.

    Only files that the note doesn't name are read. If a file named there has changed or gone, the
    collection is stored anew.
    """
    at = place(spark, folder, "readings")
    known, files = read_note(spark, at), source_files(spark, folder, "metric_docs")
    if known and known["files"] == files:
        return known
    if not known or not known["files"].items() <= files.items():
        known = {"files": {}, "table": fresh_path(spark, "readings"), "rows": 0, "newest": None}
    new = sorted(files.keys() - known["files"].keys())
    load = spark.read.schema(METRIC_DOCS).parquet(*new) if new else spark.createDataFrame([], METRIC_DOCS)
    first = not path_exists(spark, known["table"])
    staging = None if first else fresh_path(spark, "append-staging")
    added = append_new_metrics(spark, load, known["table"], DEFAULT_BUCKET_SECONDS, staging)
    rows, newest = added.agg(F.count("*"), F.max(F.unix_micros("created_on"))).first()
    removed = 0 if first else read_decision(spark, staging).filter("_superseded").count()
    if removed:
        newest = read_collection(spark, known["table"]).agg(F.max(F.unix_micros("created_on"))).first()[0]
    newest = max((t for t in (newest, None if removed else known["newest"]) if t is not None), default=None)
    return write_note(spark, at, {"files": files, "table": known["table"], "rows": known["rows"] + rows - removed, "newest": newest})


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All stored readings with their sensors, one row per id."""
    return read_collection(spark, refresh_readings(spark, folder)["table"], sensors=True)


def last_arrival(spark: SparkSession, folder: str) -> dt.datetime:
    """The newest arrival among the stored readings; the start of 1970 if there are none.

    A redelivered document isn't stored again, so its later arrivals don't count.
    """
    return spark.sql(f"select timestamp_micros({refresh_readings(spark, folder)['newest'] or 0})").first()[0]


def recent_readings(spark: SparkSession, folder: str, as_of=None, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """Stored readings that arrived within ``horizon`` before ``as_of``, read from the time ranges that can hold them."""
    note = refresh_readings(spark, folder)
    lower = spark.sql("select 1").select(F.unix_seconds(as_of_bound(as_of, horizon))).first()[0]
    step, table = DEFAULT_BUCKET_SECONDS, note["table"]
    first, last = lower // step * step, (note["newest"] or 0) // 1_000_000 // step * step
    if last < first:
        return spark.createDataFrame([], COLLECTION)
    ranges = [table]
    if (last - first) // step < NAMED_RANGES:
        ranges = [p for p in (f"{table}/time_bucket={t}" for t in range(first, last + 1, step)) if path_exists(spark, p)]
    if not ranges:
        return spark.createDataFrame([], COLLECTION)
    return T.recent(read_collection(spark, table, sensors=True, ranges=ranges), as_of, horizon, bucket_seconds=step)
