"""Load statistics: throughput of each bulk load, running totals, resume points.

A load is the set of readings delivered by one tick of a loader. Its rates are
measured over the arrival times of the rows actually stored: documents and
UTF-8 bytes over the elapsed seconds between the first and last arrival; a
load with zero elapsed time has NULL rates rather than an infinite one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from castwatch.functions.time import seconds_between

MIB = 1_048_576


def throughput(metric_docs: DataFrame, load: str = "load_id", payload: str = "json_document",
               time_col: str = "created_on") -> DataFrame:
    """Per load: docs, bytes, started, ended, elapsed_seconds, docsPerSecond, megaBytesPerSecond."""
    per_load = metric_docs.groupBy(load).agg(
        F.count(F.lit(1)).alias("docs"),
        F.sum(F.octet_length(payload)).cast("long").alias("bytes"),
        F.min(time_col).alias("started"),
        F.max(time_col).alias("ended"),
    )
    elapsed = seconds_between("started", "ended")
    ok = F.col("elapsed_seconds") > 0
    return per_load.withColumn("elapsed_seconds", elapsed).select(
        load, "docs", "bytes", "started", "ended", "elapsed_seconds",
        F.when(ok, F.col("docs") / F.col("elapsed_seconds")).alias("docsPerSecond"),
        F.when(ok, F.col("bytes") / F.lit(float(MIB)) / F.col("elapsed_seconds")).alias("megaBytesPerSecond"),
    )


def running_total(loads: DataFrame, initial: int = 0, order: tuple[str, str] = ("started", "load_id"),
                  count: str = "docs", slice_seconds: int = 86_400) -> DataFrame:
    """Cumulative ``count`` after each load, in ``order``, starting from ``initial``.

    A two-level prefix sum: loads are summed within time slices (a window per
    slice), and each slice is offset by the totals of all earlier slices (a
    window over one row per slice). No single task ever holds every load.
    """
    time_col, tie = order
    sliced = loads.withColumn("_slice", F.floor(F.unix_seconds(time_col) / slice_seconds))
    within = Window.partitionBy("_slice").orderBy(time_col, tie).rowsBetween(Window.unboundedPreceding, 0)
    slice_totals = sliced.groupBy("_slice").agg(F.sum(count).alias("_slice_total"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slice_totals.select(
        "_slice", F.coalesce(F.sum("_slice_total").over(before), F.lit(0)).alias("_offset")
    )
    return (
        sliced.withColumn("_within", F.sum(count).over(within))
        .join(offsets, "_slice")
        .select(
            *[c for c in loads.columns if c in ("load_id", time_col)],
            (F.lit(initial) + F.col("_offset") + F.col("_within")).cast("long").alias("total"),
        )
    )


def last_total(stats: DataFrame) -> DataFrame:
    """``total`` of the newest timed row over all origins (largest on a tie); 0 if none."""
    timed = stats.filter(F.col("time").isNotNull())
    newest = F.max_by("total", F.struct("time", "total"))
    return timed.agg(F.coalesce(newest, F.lit(0)).cast("long").alias("total"))


def resume_totals(stats: DataFrame) -> DataFrame:
    """Per origin: the total to resume from (newest timed row, largest on a tie) and its time."""
    timed = stats.filter(F.col("time").isNotNull())
    newest = F.max_by(F.struct("total", "time"), F.struct("time", "total"))
    return timed.groupBy("origin").agg(newest.alias("n")).select(
        "origin", F.col("n.total").alias("resume_total"), F.col("n.time").alias("as_of")
    )
