"""Data quality of reading documents: profiles, malformed rows and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwatch.functions import json as J
from castwatch.schemas import SENSORS
from castwatch.sources.collection import machine_id

KINDS = ["numbers", "numeric_text", "nulls", "absent", "invalid"]
_KIND_VALUE = {"numbers": "number", "numeric_text": "numeric_text", "nulls": "null", "absent": "absent",
               "invalid": "invalid"}

REASONS = ["malformed", "no_machine", "unknown_machine", "bad_sensor"]


def sensor_profile(metric_docs: DataFrame) -> DataFrame:
    """How each sensor arrives over JSON-object documents: 12 rows of five counts.

    One pass with partial aggregation; the one-row result is unpivoted.
    """
    parsed = F.col(J.PARSED)
    kinds = J.with_parsed(metric_docs).select(
        J.is_object("json_document", parsed).alias("_obj"),
        *[J.number_kind(parsed, f"$.{s}").alias(s) for s in SENSORS],
    ).filter("_obj")
    counts = [
        F.count_if(F.col(s) == _KIND_VALUE[k]).alias(f"{s}__{k}") for s in SENSORS for k in KINDS
    ]
    rows = ", ".join(
        f"'{s}', " + ", ".join(f"`{s}__{k}`" for k in KINDS) for s in SENSORS
    )
    return kinds.agg(*counts).selectExpr(f"stack({len(SENSORS)}, {rows}) as (sensor, {', '.join(KINDS)})")


def malformed(metric_docs: DataFrame) -> DataFrame:
    """Distinct ``(id, created_on)`` rows that are not a JSON object or whose ``_id`` disagrees."""
    parsed = F.col(J.PARSED)
    oid = J.object_id(parsed)
    problem = (
        F.when(~J.is_object("json_document", parsed), F.lit("malformed"))
        .when(oid.isNull() | (oid != F.col("id")), F.lit("id_mismatch"))
    )
    return (
        J.with_parsed(metric_docs).select("id", "created_on", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
        .distinct()
    )


def bad_sensor(parsed) -> "F.Column":
    """True when some sensor is present and non-null but does not read as a number."""
    checks = []
    for s in SENSORS:
        path = f"$.{s}"
        kind = J.json_type(parsed, path)
        checks.append(kind.isNotNull() & (kind != "VOID") & J.number_at(parsed, path).isNull())
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def quarantine(metric_docs: DataFrame, registered: DataFrame, checked: bool = False) -> DataFrame:
    """Reading rows that cannot be scored or located, with the first reason that applies.

    ``registered`` holds distinct machine ids (``id_machine``) of device
    documents. Reasons in order: malformed, no_machine, unknown_machine,
    bad_sensor. Keeps ``json_document`` so the raw row can be stored.
    ``checked`` says ``registered`` was already size-checked (and marked for
    broadcast when small), as a long-running stream does once.
    """
    parsed = F.col(J.PARSED)
    rows = J.with_parsed(metric_docs).select(
        "id", "created_on", "load_id", "json_document",
        J.is_object("json_document", parsed).alias("_obj"),
        machine_id(parsed).alias("id_machine"),
        bad_sensor(parsed).alias("_bad"),
    )
    known = registered.select("id_machine", F.lit(True).alias("_known"))
    from castwatch.plans.storage import bounded_broadcast

    joined = rows.join(known if checked else bounded_broadcast(known), "id_machine", "left")
    reason = (
        F.when(~F.col("_obj"), F.lit("malformed"))
        .when(F.col("id_machine").isNull(), F.lit("no_machine"))
        .when(F.col("_known").isNull(), F.lit("unknown_machine"))
        .when(F.col("_bad"), F.lit("bad_sensor"))
    )
    return (
        joined.select("id", "created_on", "load_id", reason.alias("reason"), "json_document")
        .filter(F.col("reason").isNotNull())
    )
