"""Device documents: fields, grouping, JSON rendering, geometry and the typed table.

Device documents describe where each machine stands: ``id_machine``,
``country``, ``state``, ``city`` and a GeoJSON ``geometry``. Text fields are
read exactly as written (case, spaces and Unicode matter); NULL, absent and
non-text values read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwatch.functions import json as J
from castwatch.schemas import MAX_ID_LENGTH, MAX_TEXT_LENGTH

TEXT_FIELDS = ["id_machine", "country", "state", "city"]


def project_fields(devices: DataFrame, fields: list[str] = TEXT_FIELDS, keep: list[str] | None = None) -> DataFrame:
    """``id`` (or ``keep``) and each named top-level field as exact text."""
    parsed = F.col(J.PARSED)
    keep = ["id"] if keep is None else keep
    return J.with_parsed(devices).select(*keep, *[J.text_at(parsed, f"$.{f}").alias(f) for f in fields])


def id_consistency(devices: DataFrame) -> DataFrame:
    """Each row's key beside its document's ``_id`` and whether they agree exactly."""
    parsed = F.col(J.PARSED)
    oid = J.object_id(parsed)
    return J.with_parsed(devices).select(
        "id",
        oid.alias("object_id"),
        F.coalesce(oid == F.col("id"), F.lit(False)).alias("consistent"),
    )


def roster(devices: DataFrame) -> DataFrame:
    """One ``id_machine`` per device document, repeats and NULLs kept."""
    return project_fields(devices, ["id_machine"], keep=[])


def count_by(devices: DataFrame, field: str = "state", more_than: int | None = None) -> DataFrame:
    """Devices per exact text of ``field`` (NULL is one group), largest first.

    Ordered by count descending, then the field ascending with NULL last.
    """
    grouped = (
        project_fields(devices, [field], keep=[])
        .groupBy(field)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    if more_than is not None:
        grouped = grouped.filter(F.col("count") > F.lit(more_than))
    return grouped.orderBy(F.desc("count"), F.asc_nulls_last(field))


def top_groups(devices: DataFrame, field: str = "state", k: int = 3, more_than: int = 50) -> DataFrame:
    """The ``k`` largest groups of :func:`count_by` above ``more_than``; ties by field, NULL last."""
    return count_by(devices, field, more_than).limit(k)


def _state_object(field: str):
    return F.struct(F.col(field).alias(field), F.col("count").alias("machinesDeployed"))


def _json(col):
    # NULL members are written out, never dropped.
    return F.to_json(col, {"ignoreNullFields": "false"})


def json_objects(top: DataFrame, field: str = "state") -> DataFrame:
    """One JSON object ``{field, machinesDeployed}`` per group row."""
    return top.select(_json(_state_object(field)).alias("doc"))


def json_arrays(top: DataFrame, field: str = "state") -> DataFrame:
    """One single-element JSON array per group row."""
    return top.select(_json(F.array(_state_object(field))).alias("doc"))


def json_array_agg(top: DataFrame, field: str = "state") -> DataFrame:
    """All group rows folded into one JSON array, largest first; NULL if there are none.

    The groups are few (a top-k result), so collecting them into one array in
    one row is bounded by ``k``.
    """
    keyed = F.struct(
        (-F.col("count")).alias("neg_count"),
        F.col(field).isNull().alias("null_last"),
        F.col(field).alias("sort_key"),
        _state_object(field).alias("obj"),
    )
    agg = top.agg(F.array_sort(F.collect_list(keyed)).alias("items"))
    objs = F.transform("items", lambda x: x["obj"])
    return agg.select(F.when(F.size("items") > 0, _json(objs)).alias("doc"))


def sort_by_field(devices: DataFrame, field: str = "state") -> DataFrame:
    """Device rows ordered by the exact text of ``field`` (binary order), NULL last."""
    parsed = F.col(J.PARSED)
    return J.with_parsed(devices).select(
        "id", J.text_at(parsed, f"$.{field}").alias(field), "json_document"
    ).orderBy(F.asc_nulls_last(field))


def serialize(devices: DataFrame) -> DataFrame:
    """Each document as compact JSON text (keys sorted; strings kept exactly)."""
    text = F.coalesce(F.to_json(J.parse("json_document")), F.col("json_document"))
    return devices.select("id", text.alias("text"))


def serialize_pretty(devices: DataFrame) -> DataFrame:
    """Each document as indented JSON text, one field a line.

    Values inside a field stay on its line. Text that is not a JSON object is returned as it is.
    """
    fields = F.try_variant_get(F.col(J.PARSED), "$", "map<string,variant>")
    text = F.to_json(fields, {"pretty": "true", "ignoreNullFields": "false"})
    return J.with_parsed(devices).select("id", F.coalesce(text, "json_document").alias("text"))


def reregistered(devices: DataFrame) -> DataFrame:
    """Machine ids with more than one device document, and when they were registered."""
    fields = J.with_parsed(devices).select(
        "created_on", J.text_at(F.col(J.PARSED), "$.id_machine").alias("id_machine")
    )
    return (
        fields.filter(F.col("id_machine").isNotNull())
        .groupBy("id_machine")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.min("created_on").alias("first_registered"),
            F.max("created_on").alias("last_registered"),
        )
        .filter(F.col("registrations") > 1)
    )


def device_points(devices: DataFrame) -> DataFrame:
    """``id``, ``id_machine`` and the GeoJSON Point as ``lon``, ``lat`` (NULL otherwise)."""
    parsed = F.col(J.PARSED)
    point = J.point_at(parsed, "$.geometry")
    return J.with_parsed(devices).select(
        "id",
        J.text_at(parsed, "$.id_machine").alias("id_machine"),
        point["lon"].alias("lon"),
        point["lat"].alias("lat"),
    )


def latest_registration_points(devices: DataFrame) -> DataFrame:
    """One location per machine: the point of its newest device document.

    A machine registered again after a move is placed where its latest
    registration says; used where a long-running job must not stop on a
    re-registration.
    """
    parsed = F.col(J.PARSED)
    dated = J.with_parsed(devices).select(
        "id", "created_on", J.text_at(parsed, "$.id_machine").alias("id_machine"), J.point_at(parsed, "$.geometry").alias("point")
    )
    newest = F.max_by(F.struct("point.lon", "point.lat"), F.struct("created_on", "id"))
    return (
        dated.filter(F.col("id_machine").isNotNull())
        .groupBy("id_machine")
        .agg(newest.alias("p"))
        .select("id_machine", F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))
    )


def typed_candidates(devices: DataFrame) -> DataFrame:
    """The typed table's six columns, projected from every device document."""
    parsed = F.col(J.PARSED)
    point = J.point_at(parsed, "$.geometry")
    return J.with_parsed(devices).select(
        *[J.text_at(parsed, f"$.{f}").alias(f) for f in TEXT_FIELDS],
        point.alias("geometry"),
    )


CONSTRAINT_RULES = (
    [("not_null", c) for c in ["id_machine", "country", "state", "city", "geometry"]]
    + [("max_length", "id_machine"), ("max_length", "country"), ("max_length", "state"), ("max_length", "city")]
    + [("primary_key", "id_machine")]
)


def constraint_report(candidates: DataFrame, key: str = "id_machine",
                      max_lengths: dict[str, int] | None = None) -> DataFrame:
    """Violation counts of the typed table's rules, one row per rule (zeros included).

    ``not_null`` counts NULLs; ``max_length`` counts values longer than the limit
    in characters; ``primary_key`` counts rows whose key occurs more than once.
    The key check is a partial aggregate of key counts; every other rule is a
    ``count_if`` in one pass.
    """
    limits = max_lengths or {
        "id_machine": MAX_ID_LENGTH,
        "country": MAX_TEXT_LENGTH,
        "state": MAX_TEXT_LENGTH,
        "city": MAX_TEXT_LENGTH,
    }
    counts = []
    for rule, column in CONSTRAINT_RULES:
        if rule == "not_null":
            counts.append(F.count_if(F.col(column).isNull()).alias(f"{rule}:{column}"))
        elif rule == "max_length":
            counts.append(F.count_if(F.char_length(column) > limits[column]).alias(f"{rule}:{column}"))
    names = [f"{r}:{c}" for r, c in CONSTRAINT_RULES if r != "primary_key"]
    stack = ", ".join(f"'{n.split(':')[0]}', '{n.split(':')[1]}', cast(`{n}` as bigint)" for n in names)
    single = candidates.agg(*counts).selectExpr(f"stack({len(names)}, {stack}) as (rule, column, violations)")
    dup = (
        candidates.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations"))
        .select(F.lit("primary_key").alias("rule"), F.lit(key).alias("column"), "violations")
    )
    return single.unionByName(dup)


def typed_table(candidates: DataFrame) -> DataFrame:
    """The typed table's stored columns: text fields and ``lon``, ``lat``."""
    return candidates.select(*TEXT_FIELDS, F.col("geometry.lon").alias("lon"), F.col("geometry.lat").alias("lat"))


def lookup_on_read(left: DataFrame, points: DataFrame, key: str = "id_machine") -> DataFrame:
    """Attach ``lon``, ``lat`` from device points; fail if a matched machine has two documents.

    The device side is reduced to one row per machine with its document count,
    so the join can never duplicate a reading. A left row whose machine has more
    than one document raises instead of picking one.
    """
    per_machine = (
        points.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_documents"),
            F.first("lon").alias("lon"),
            F.first("lat").alias("lat"),
        )
    )
    error = F.raise_error(F.concat(F.lit("machine has more than one device document: "), F.col(key)))
    # A filter runs whichever columns are read later; a check in a column would go with the column.
    joined = left.join(per_machine, key, "left").filter(F.when(F.col("_documents") > 1, error.cast("boolean")).otherwise(True))
    cols = [c for c in left.columns if c != key]
    return joined.select(
        key,
        "lon",
        "lat",
        *cols,
    )


def lookup_on_write(left: DataFrame, table: DataFrame, key: str = "id_machine") -> DataFrame:
    """Attach ``lon``, ``lat`` from the typed device table (unique ``key``)."""
    cols = [c for c in left.columns if c != key]
    return left.join(table.select(key, "lon", "lat"), key, "left").select(key, "lon", "lat", *cols)


def registration_history(devices: DataFrame) -> DataFrame:
    """When and where each machine was registered: one row per document that names a machine.

    A registration is valid from its document's time until the machine's next
    one (NULL for the current one); equal times are ordered by id. A machine has
    few registrations, so its window is small. ``violations`` counts the typed
    table's rules that the registration alone breaks.
    """
    parsed = F.col(J.PARSED)
    point = J.point_at(parsed, "$.geometry")
    rows = J.with_parsed(devices).select(
        "id", *[J.text_at(parsed, f"$.{f}").alias(f) for f in TEXT_FIELDS], "created_on",
        point["lon"].alias("lon"), point["lat"].alias("lat"),
    ).filter("id_machine is not null")
    broken = [F.char_length("id_machine") > 50, F.col("lon").isNull()]
    broken += [F.col(c).isNull() | (F.char_length(c) > 100) for c in ("country", "state", "city")]
    violations = sum((F.coalesce(b, F.lit(False)).cast("long") for b in broken), F.lit(0).cast("long"))
    following = F.lead("created_on").over(Window.partitionBy("id_machine").orderBy("created_on", "id"))
    return rows.select(
        "id", "id_machine", F.col("created_on").alias("valid_from"), following.alias("valid_to"),
        "country", "state", "city", "lon", "lat", violations.alias("violations"),
    )


def place_at(readings: DataFrame, history: DataFrame, time_col: str = "as_of") -> DataFrame:
    """Attach ``lon``, ``lat`` of each machine's registration valid at ``time_col``; NULL without one.

    A machine's registrations don't overlap, so no reading is doubled.
    """
    periods = history.select(F.col("id_machine").alias("_machine"), "valid_from", "valid_to", "lon", "lat")
    then = (F.col("valid_from") <= F.col(time_col)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col(time_col)))
    joined = readings.join(periods, (F.col("id_machine") == F.col("_machine")) & then, "left")
    return joined.drop("_machine", "valid_from", "valid_to")


def relocations(devices: DataFrame) -> DataFrame:
    """Machines registered more than once: first and newest registration, and whether it moved.

    ``moved`` is true when the newest registration's point or city differs
    from the first one's (NULL-safe). Registrations are ordered by
    ``created_on``, then document id.
    """
    parsed = F.col(J.PARSED)
    point = J.point_at(parsed, "$.geometry")
    regs = J.with_parsed(devices).select(
        "id", "created_on",
        J.text_at(parsed, "$.id_machine").alias("id_machine"),
        J.text_at(parsed, "$.city").alias("city"),
        point["lon"].alias("lon"), point["lat"].alias("lat"),
    )
    reg = F.struct("created_on", "lon", "lat", "city")
    order = F.struct("created_on", "id")
    grouped = (
        regs.filter(F.col("id_machine").isNotNull())
        .groupBy("id_machine")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.min_by(reg, order).alias("f"),
            F.max_by(reg, order).alias("l"),
        )
        .filter(F.col("registrations") > 1)
    )
    moved = ~(
        F.col("f.lon").eqNullSafe(F.col("l.lon"))
        & F.col("f.lat").eqNullSafe(F.col("l.lat"))
        & F.col("f.city").eqNullSafe(F.col("l.city"))
    )
    return grouped.select(
        "id_machine", "registrations",
        F.col("f.created_on").alias("first_registered"), F.col("l.created_on").alias("last_registered"),
        F.col("f.lon").alias("first_lon"), F.col("f.lat").alias("first_lat"),
        F.col("l.lon").alias("last_lon"), F.col("l.lat").alias("last_lat"),
        F.col("f.city").alias("first_city"), F.col("l.city").alias("last_city"),
        moved.alias("moved"),
    )
