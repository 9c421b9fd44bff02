"""Approximate aggregates: per-machine sensor quantiles and distinct machines per hour.

Both use mergeable sketches (quantile summaries and HyperLogLog++), so partial
aggregates are built before the shuffle and a machine that sends a large share
of all rows never concentrates raw values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwatch.functions.time import floor_to
from castwatch.schemas import SENSORS


def sensor_quantiles(readings: DataFrame, key: str = "id_machine", accuracy: int = 2000) -> DataFrame:
    """Per ``(machine, sensor)``: exact count and approximate p50 and p95 of non-NULL values.

    ``readings`` carries ``key`` and the 12 sensors under their source names.
    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    def of(name: str):
        q = F.percentile_approx(name, [0.5, 0.95], accuracy)
        return F.struct(F.lit(name).alias("sensor"), F.count(name).alias("n"), q.alias("_q")).alias(name)

    # All sensors are aggregated side by side and become rows afterwards, so readings aren't multiplied.
    machines = readings.filter(F.col(key).isNotNull()).groupBy(key).agg(*map(of, SENSORS))
    return machines.select(key, F.inline(F.array(*SENSORS))).filter("n > 0").select(
        key, "sensor", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


def distinct_per_hour(rows: DataFrame, key: str = "id_machine", time_col: str = "created_on",
                      rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-NULL ``key`` per UTC hour of ``time_col``.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ estimate;
    with 0.01, an error of 5% is five deviations away.
    """
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(floor_to(time_col, 3600).alias("hour"))
        .agg(F.approx_count_distinct(key, rsd).alias("machines"))
    )
