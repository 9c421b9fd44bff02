"""How far the sensor values of each hour lie from those that the failure model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castwatch.functions.time import floor_to
from castwatch.schemas import SENSORS


def sensor_values(readings: DataFrame, learned: Column) -> DataFrame:
    """How often each value of a sensor occurs in each hour of arrival: ``sensor``, ``hour``, ``value``, ``n``, and ``learned`` of these."""
    values = F.filter(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("value")) for s in SENSORS]), lambda v: v["value"].isNotNull())
    rows = readings.select(floor_to("created_on", 3600).alias("hour"), learned.cast("long").alias("learned"), F.inline(values))
    return rows.groupBy("sensor", "hour", "value").agg(F.count("*").alias("n"), F.sum("learned").alias("learned"))


def _up_to(rows: DataFrame, count: str, *groups: str) -> DataFrame:
    """Add ``count`` summed over all values of the group up to the row's own, and the group's total.

    Rows are summed within their part first. Parts are ranges of values, so what lies below a part is the sum of
    the parts before it; no group is ever one task's work.
    """
    parts = rows.groupBy(*groups, "part").agg(F.sum(count).alias("of_part"))
    across = Window.partitionBy(*groups)
    below = parts.select(
        *groups, "part", (F.sum("of_part").over(across.orderBy("part")) - F.col("of_part")).alias("below"), F.sum("of_part").over(across).alias(f"{count}_total")
    )
    within = F.sum(count).over(Window.partitionBy(*groups, "part").orderBy("value"))
    return rows.withColumn("within", within).join(below, [*groups, "part"]).withColumn(f"{count}_up_to", F.col("within") + F.col("below")).drop("within", "below")


def distances(parts: DataFrame) -> DataFrame:
    """The greatest difference between the shares of an hour's and of all learned values that are at most x, over all x.

    ``parts`` holds the rows of ``sensor_values`` with ``part``, the number of the range of ``sensor`` and ``value`` they lie
    in. Between two values of an hour its own share stands still, so both shares are compared only at these values and
    just below them. NULL if a sensor has no learned values.
    """
    learned = _up_to(parts.groupBy("sensor", "part", "value").agg(F.sum("learned").alias("learned")), "learned", "sensor")
    both = _up_to(parts.drop("learned"), "n", "sensor", "hour").join(learned, ["sensor", "part", "value"])
    at = F.abs(F.col("n_up_to") / F.col("n_total") - F.try_divide("learned_up_to", "learned_total"))
    below = F.abs((F.col("n_up_to") - F.col("n")) / F.col("n_total") - F.try_divide(F.col("learned_up_to") - F.col("learned"), F.col("learned_total")))
    return both.groupBy("hour", "sensor").agg(F.max("n_total").alias("readings"), F.max(F.greatest(at, below)).alias("distance"))
