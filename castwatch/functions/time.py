"""Time arithmetic in epoch units, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def interval_micros(interval: str) -> int:
    """Length of an interval such as ``'10 seconds'`` or ``'1 minute'`` in microseconds."""
    units = {
        "microsecond": 1,
        "millisecond": 1_000,
        "second": 1_000_000,
        "minute": 60_000_000,
        "hour": 3_600_000_000,
        "day": 86_400_000_000,
    }
    parts = interval.strip().lower().split()
    if len(parts) != 2:
        raise ValueError(f"interval must look like '10 seconds', got {interval!r}")
    amount, unit = float(parts[0]), parts[1].rstrip("s")
    if unit not in units:
        raise ValueError(f"unknown interval unit in {interval!r}")
    return int(round(amount * units[unit]))


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long epoch-aligned range holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / step) * step)


def ceil_to(ts: Column | str, seconds: int) -> Column:
    """End of the range holding ``ts``; ``ts`` itself when it lies on a boundary."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.ceil(F.unix_micros(_col(ts)) / step) * step)


def epoch_bucket(ts: Column | str, seconds: int) -> Column:
    """Epoch seconds of the range start: ``floor(epoch seconds / n) * n`` as BIGINT."""
    micros = F.unix_micros(_col(ts))
    return (F.floor(micros / (seconds * 1_000_000)) * seconds).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def as_of_bound(as_of, horizon: str) -> Column:
    """``as_of - horizon`` as a timestamp column; ``as_of=None`` means run time."""
    base = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return F.timestamp_micros(F.unix_micros(base) - F.lit(interval_micros(horizon)))
