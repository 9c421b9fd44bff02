"""The stored metrics collection: one row per reading id, first arrival wins.

Loads may be replayed whole and single documents redelivered later with a new
arrival time. The collection keeps, for each document id, the row with the
earliest ``created_on``; rows equal in ``(id, created_on)`` are copies, so that
row is unique. Stored rows carry the machine id and the sensors lifted out of the
document, so that reading history parses no text, and a ``time_bucket`` (epoch
seconds of the arrival range) used for partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwatch.functions import json as J
from castwatch.functions.time import epoch_bucket
from castwatch.plans.storage import BROADCAST_MAX_ROWS
from castwatch.schemas import DEFAULT_BUCKET_SECONDS, SENSORS

RAW_COLUMNS = ["id", "created_on", "load_id", "json_document"]


def first_arrivals(metric_docs: DataFrame) -> DataFrame:
    """Keep each id's earliest arrival (identical replays count once).

    Most ids arrive once, and their documents stay where they are. Only those of ids that arrive again are
    grouped, by an aggregate rather than a window: it collapses replayed copies before the shuffle, so an id
    delivered many times never piles up in one task.
    """
    cols = [c for c in RAW_COLUMNS if c in metric_docs.columns and c != "id"]
    first = F.min_by(F.struct(*cols), "created_on").alias("first")
    # Ids are told apart by a hash, which is small to broadcast. Ids that share one are only grouped needlessly.
    again = metric_docs.groupBy(F.xxhash64("id").alias("_hash")).agg((F.count("*") + F.count_if(F.col("created_on").isNull())).alias("n"))
    again = again.filter("n > 1").select("_hash")
    few = again.count() <= BROADCAST_MAX_ROWS
    rows = metric_docs.select("id", *cols)

    def of(how: str) -> DataFrame:
        return rows.join(F.broadcast(again), F.xxhash64("id") == F.col("_hash"), how)

    grouped = (of("left_semi") if few else rows).groupBy("id").agg(first).select("id", *[f"first.{c}" for c in cols])
    return of("left_anti").unionByName(grouped) if few else grouped


def machine_id(parsed: Column) -> Column:
    """``$.id_machine`` exactly as written; NULL if absent or not text."""
    return J.text_at(parsed, "$.id_machine")


def time_bucket(created_on: Column | str, seconds: int = DEFAULT_BUCKET_SECONDS, floor: str | None = None) -> Column:
    """Epoch seconds of the arrival range; rows before ``floor`` (UTC) share the range below it."""
    bucket = epoch_bucket(created_on, seconds)
    if floor is None:
        return bucket
    floor_s = utc_epoch_seconds(floor)
    ts = F.col(created_on) if isinstance(created_on, str) else created_on
    return F.when(F.unix_seconds(ts) < F.lit(floor_s), F.lit(floor_s - seconds)).otherwise(bucket)


def utc_epoch_seconds(text: str) -> int:
    """Epoch seconds of ``'YYYY-MM-DD HH:MM:SS'`` read as UTC, whatever the session time zone."""
    import datetime as dt

    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp())


def to_collection_rows(first: DataFrame, seconds: int = DEFAULT_BUCKET_SECONDS, floor: str | None = None) -> DataFrame:
    """Shape first arrivals as stored rows: add ``id_machine``, ``time_bucket`` and the 12 sensors as numbers."""
    parsed = F.col(J.PARSED)
    return J.with_parsed(first).select(
        "id",
        "created_on",
        "load_id",
        machine_id(parsed).alias("id_machine"),
        time_bucket("created_on", seconds, floor).alias("time_bucket"),
        "json_document",
        *[J.number_at(parsed, f"$.{name}").alias(name) for name in SENSORS],
    )


def collection(metric_docs: DataFrame, seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The stored collection of all of ``metric_docs``, computed (not written)."""
    return to_collection_rows(first_arrivals(metric_docs), seconds)
