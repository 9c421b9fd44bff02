"""Will a machine that is still healthy be found failing within the hour? Outcomes and features of its readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwatch.schemas import VIEW_SENSORS

HOUR = 3_600_000_000  # microseconds
STEP = HOUR // 6
BEFORE = [f"{s}_before" for s in VIEW_SENSORS]


def next_verdicts(judged: DataFrame) -> DataFrame:
    """Judged readings (``id``, ``id_machine``, ``created_on``, ``failed``) found healthy, with ``fails_soon``: whether one of the machine's
    readings of the next hour was found failing. Readings without a later verdict in that hour are left out.

    Each hour of a machine is one window, together with a copy of its next hour, so a busy machine is spread over tasks.
    """
    at = F.unix_micros("created_on")
    own = F.floor(at / HOUR)
    rows = judged.withColumn("at", at).withColumn("own", own).withColumn("hour", F.explode(F.array(own, own - 1)))
    later = Window.partitionBy("id_machine", "hour").orderBy("at").rangeBetween(1, HOUR)
    rows = rows.withColumn("fails_soon", F.max("failed").over(later))
    return rows.filter("own = hour and failed = 0 and fails_soon is not null").drop("at", "own", "hour")


def with_last_hour(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Add each sensor's mean over the machine's last hour before the reading, in whole steps of ten minutes.

    Both tables have ``id_machine``, ``created_on`` and the 12 view sensors. Without earlier values, the reading's own
    value stands for them.
    """
    step = F.floor(F.unix_micros("created_on") / STEP)
    sums = [x for s in VIEW_SENSORS for x in (F.sum(s).alias(f"{s}_sum"), F.count(s).alias(f"{s}_n"))]
    steps = history.groupBy("id_machine", step.alias("past")).agg(*sums)
    # Each step counts for the six after it.
    following = steps.withColumn("step", F.explode(F.sequence(F.col("past") + 1, F.col("past") + 6)))
    means = following.groupBy("id_machine", "step").agg(*[F.try_divide(F.sum(f"{s}_sum"), F.sum(f"{s}_n")).alias(b) for s, b in zip(VIEW_SENSORS, BEFORE)])
    joined = readings.withColumn("step", step).join(means, ["id_machine", "step"], "left").drop("step")
    return joined.withColumns({b: F.coalesce(b, s) for s, b in zip(VIEW_SENSORS, BEFORE)})
