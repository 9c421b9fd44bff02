"""Sensor readings: typing, recency, latest reading per machine, history.

The current-readings view answers "what does each machine read right now?":
readings that arrived within the horizon before ``as_of`` (no upper bound),
and for each machine the readings at its latest arrival time. Ties keep every
tied reading; readings without a machine id are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from castwatch.functions import json as J
from castwatch.functions.time import as_of_bound, ceil_to, floor_to, interval_micros, seconds_between
from castwatch.schemas import DEFAULT_BUCKET_SECONDS, DEFAULT_HORIZON, SENSORS, VIEW_RENAMES
from castwatch.sources.collection import machine_id


def sensor_columns(parsed: Column, rename: bool = True) -> list[Column]:
    """The 12 sensors read as DOUBLE, optionally with the view's one rename."""
    cols = []
    for name in SENSORS:
        alias = VIEW_RENAMES.get(name, name) if rename else name
        cols.append(J.number_at(parsed, f"$.{name}").alias(alias))
    return cols


def conform(metric_docs: DataFrame) -> DataFrame:
    """Cast each reading document to its 14 declared fields.

    Keeps ``id``, ``created_on`` and ``load_id``; adds ``object_id`` (the
    document's ``_id``), ``id_machine``, ``sampleperiod`` and the 12 sensors with
    their source names. Undeclared fields are dropped; a document that is not a
    JSON object reads as all NULL.
    """
    parsed = F.col(J.PARSED)
    return J.with_parsed(metric_docs).select(
        "id",
        "created_on",
        "load_id",
        J.object_id(parsed).alias("object_id"),
        machine_id(parsed).alias("id_machine"),
        J.instant_at(parsed, "$.sampleperiod").alias("sampleperiod"),
        *sensor_columns(parsed, rename=False),
    )


def hourly_statistics(readings: DataFrame) -> DataFrame:
    """Count, least, greatest and mean value by machine, hour of arrival and sensor (source names).

    All sensors are aggregated side by side and become rows afterwards, so readings aren't multiplied.
    """
    def of(name: str) -> Column:
        found = [F.count(name).alias("readings"), F.min(name).alias("minimum"), F.max(name).alias("maximum"), F.avg(name).alias("mean")]
        return F.struct(F.lit(name).alias("sensor"), *found).alias(name)

    hours = readings.filter("id_machine is not null").groupBy("id_machine", floor_to("created_on", 3600).alias("hour"))
    return hours.agg(*map(of, SENSORS)).select("id_machine", "hour", F.inline(F.array(*SENSORS))).filter("readings > 0")


def flatten(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``id_machine`` and the 12 view sensors of each reading.

    Stored readings carry them as columns; those of other rows are read from their documents.
    ``keep`` lists input columns to carry along in front (for example ``id``).
    """
    if {"id_machine", *SENSORS} <= set(df.columns):
        return df.select(*(keep or []), "id_machine", *[F.col(s).alias(VIEW_RENAMES.get(s, s)) for s in SENSORS])
    parsed = F.col(J.PARSED)
    return J.with_parsed(df).select(*(keep or []), machine_id(parsed).alias("id_machine"), *sensor_columns(parsed))


def recent(df: DataFrame, as_of=None, horizon: str = DEFAULT_HORIZON, time_col: str = "created_on",
           bucket_seconds: int | None = None) -> DataFrame:
    """Rows with ``time_col >= as_of - horizon``; no upper bound.

    ``as_of=None`` means the current time. For a stored collection, give the
    width of its ranges as ``bucket_seconds``: the same bound is then stated on ``time_bucket``, so that partition
    folders outside the window are never listed or read. Rows stored before
    the layout's floor share the range just below it, which this bound keeps
    whenever it could hold a matching row.
    """
    lower = as_of_bound(as_of, horizon)
    out = df.filter(F.col(time_col) >= lower)
    if bucket_seconds:
        first = F.floor(F.unix_seconds(lower) / bucket_seconds) * bucket_seconds
        out = out.filter(F.col("time_bucket") >= first)
    return out


def last_seen(df: DataFrame, key: str = "id_machine", time_col: str = "created_on") -> DataFrame:
    """Greatest ``time_col`` per non-NULL ``key``."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(time_col).alias("last_seen"))
    )


def latest_per_key(df: DataFrame, key: str = "id_machine", time_col: str = "created_on") -> DataFrame:
    """Rows whose time equals the greatest time of their key; ties all kept.

    Computed as a per-key maximum (partially aggregated before the shuffle)
    joined back on ``(key, time)``. Rows of one busy key hash on both columns,
    so they spread over many tasks instead of one.
    """
    base = df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
    latest = base.groupBy(key).agg(F.max(time_col).alias(time_col))
    return base.join(latest, [key, time_col], "left_semi").select(*df.columns)


def current_readings(collection: DataFrame, as_of=None, horizon: str = DEFAULT_HORIZON,
                     bucket_seconds: int | None = None) -> DataFrame:
    """Latest recent rows per machine of a collection carrying ``id_machine``."""
    return latest_per_key(recent(collection, as_of, horizon, bucket_seconds=bucket_seconds))


def alarm_seconds(alarms: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Alarms (``id_machine``, ``created_on``, ``probability``, ``failed``) summed by second, with the number of their episode.

    An alarm at most ``gap`` after the machine's previous one continues its
    episode. Alarms of a machine and second are summed first, so a chatty machine's
    window holds no more rows than there are seconds.
    """
    seconds = alarms.groupBy("id_machine", second_of("created_on").alias("second")).agg(
        F.min("created_on").alias("started"), F.max("created_on").alias("ended"), F.count(F.lit(1)).alias("alarms"),
        F.max("probability").alias("peak"), F.count_if(F.col("failed") == 1).alias("confirmed"),
        F.count_if(F.col("failed") == 0).alias("denied"),
    )
    order = Window.partitionBy("id_machine").orderBy("second")
    since = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order))
    begins = F.coalesce(since > interval_micros(gap), F.lit(True)).cast("long")
    return seconds.withColumn("begins", begins).withColumn("episode", F.sum("begins").over(order)).drop("begins")


def second_of(time: str) -> Column:
    return F.floor(F.unix_micros(time) / 1_000_000)


def episodes(alarms: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Join alarms into episodes (see :func:`alarm_seconds`)."""
    return alarm_seconds(alarms, gap).groupBy("id_machine", "episode").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("alarms").alias("alarms"),
        F.max("peak").alias("peak_probability"), F.sum("confirmed").alias("confirmed"), F.sum("denied").alias("denied"),
    ).drop("episode")


def current_metrics_from(latest_rows: DataFrame) -> DataFrame:
    """The view's 13 columns from collection rows (id_machine and 12 sensors)."""
    return flatten(latest_rows)


def history_windows(collection: DataFrame, horizon: str = DEFAULT_HORIZON, step_seconds: int = 60,
                    last: Column | None = None) -> DataFrame:
    """Attach to each reading every ``as_of`` (a multiple of ``step_seconds``) whose window holds it.

    A reading at ``t`` is recent for ``as_of`` in ``[t, t + horizon]``. Each row
    is repeated once per step inside that span (a bounded, parameter-sized
    fan-out); ``last`` caps ``as_of`` at the end of the replayed range.
    """
    step = step_seconds * 1_000_000
    span = interval_micros(horizon)
    first_us = F.unix_micros(ceil_to("created_on", step_seconds))
    last_us = F.unix_micros(F.col("created_on")) + F.lit(span)
    if last is not None:
        last_us = F.least(last_us, F.unix_micros(last))
    last_us = F.floor(last_us / step) * step
    steps = F.when(first_us <= last_us, F.sequence(first_us, last_us, F.lit(step).cast("long")))
    as_of = F.explode(steps)
    return (
        collection.filter(F.col("created_on").isNotNull())
        .withColumn("as_of_us", as_of)
        .withColumn("as_of", F.timestamp_micros("as_of_us"))
        .drop("as_of_us")
    )


def latest_per_window(windows: DataFrame, key: str = "id_machine", time_col: str = "created_on") -> DataFrame:
    """Per ``(as_of, key)``, the rows at the greatest time; ties all kept."""
    base = windows.filter(F.col(key).isNotNull())
    latest = base.groupBy("as_of", key).agg(F.max(time_col).alias(time_col))
    return base.join(latest, ["as_of", key, time_col], "left_semi").select(*windows.columns)


def dropouts(collection: DataFrame, horizon: str = DEFAULT_HORIZON, key: str = "id_machine",
             time_col: str = "created_on", slice_seconds: int = 3600) -> DataFrame:
    """Silences longer than ``horizon`` between consecutive distinct arrivals of a machine.

    Arrivals are ordered within ``(machine, time slice)`` windows, so a machine
    that sends a large share of all rows is spread over many tasks; gaps that
    straddle slices are found from each slice's first and last arrival.
    """
    span = interval_micros(horizon) / 1_000_000.0
    times = (
        collection.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .select(key, time_col)
        .distinct()
        .withColumn("slice", F.floor(F.unix_seconds(time_col) / slice_seconds))
    )
    within_w = Window.partitionBy(key, "slice").orderBy(time_col)
    within = times.select(
        key,
        F.lag(time_col).over(within_w).alias("gap_start"),
        F.col(time_col).alias("gap_end"),
    )
    bounds = times.groupBy(key, "slice").agg(
        F.min(time_col).alias("first_t"), F.max(time_col).alias("last_t")
    )
    across_w = Window.partitionBy(key).orderBy("slice")
    across = bounds.select(
        key,
        F.lag("last_t").over(across_w).alias("gap_start"),
        F.col("first_t").alias("gap_end"),
    )
    gaps = within.unionByName(across).filter(F.col("gap_start").isNotNull())
    gaps = gaps.withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    return gaps.filter(F.col("gap_seconds") > F.lit(span)).select(key, "gap_start", "gap_end", "gap_seconds")


def activity(collection: DataFrame, key: str = "id_machine", time_col: str = "created_on") -> DataFrame:
    """Rows, first and last arrival per non-NULL machine."""
    return (
        collection.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min(time_col).alias("first_seen"),
            F.max(time_col).alias("last_seen"),
        )
    )
