"""Typed field access on JSON documents stored as text.

Documents are parsed once per row into a VARIANT with ``try_parse_json``; text
that is not valid JSON, or an object that repeats a key, parses to NULL. Fields
are then read with typed rules that mirror how the documents are produced:

* text fields keep the JSON string exactly (no trimming or case change); any
  other JSON type reads as NULL;
* numeric fields accept a JSON number, a string holding a decimal number
  (``"151.3"``) and booleans (1/0); anything else reads as NULL;
* ids may be written plain or wrapped as ``{"$oid": ...}``; times as ISO text
  or wrapped as ``{"$date": ...}``.

All helpers return Spark Columns, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent, nothing around it.
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _listed(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _only(listed: Column, text: Column) -> Column:
    whole = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    alone = F.variant_get(listed, "$[1]", "variant").isNull() & whole
    return F.when(alone, F.variant_get(listed, "$[0]", "variant"))


def parse(doc: Column | str) -> Column:
    """Parse JSON text to VARIANT; NULL when the text is not exactly one valid JSON value.

    Spark's parser stops at the end of the first value and would lose text after it silently. So the document
    is parsed inside an array, which must have one element. Only a document that holds a ``]`` could close that
    array itself; it is parsed a second time, inside an object.
    """
    text = _col(doc)
    return _only(_listed(text), text)


# Name of the parsed-document column added by :func:`with_parsed`.
PARSED = "_parsed"


def with_parsed(df, doc: str = "json_document", name: str = PARSED):
    """``df`` plus the document parsed once into VARIANT column ``name``, as :func:`parse` does.

    The column is produced by one-row-in, one-row-out generators. The optimizer
    cannot push a filter on a field of the document beneath a generator, so it
    never inlines the parse into that filter; every field is then read from the
    one parsed value. A frame that already carries the column is returned as it is.
    """
    if name in df.columns:
        return df
    listed = df.select("*", F.explode(F.array(_listed(_col(doc)))).alias("_listed"))
    return listed.select("*", F.explode(F.array(_only(F.col("_listed"), _col(doc)))).alias(name)).drop("_listed")


def is_object(doc: Column | str, parsed: Column | str) -> Column:
    """True when the text parsed and is a JSON object (not an array or scalar)."""
    return _col(parsed).isNotNull() & _col(doc).rlike(r"^\s*[{]")


def json_type(v: Column | str, path: str) -> Column:
    """Variant type name of the value at ``path`` (NULL when absent)."""
    return F.schema_of_variant(F.variant_get(_col(v), path, "variant"))


def text_at(v: Column | str, path: str) -> Column:
    """The JSON string at ``path`` exactly as written; NULL for any other type."""
    v = _col(v)
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number_at(v: Column | str, path: str, booleans: bool = True) -> Column:
    """A JSON number, decimal text or (when ``booleans``) a boolean at ``path`` as DOUBLE, else NULL."""
    v = _col(v)
    kind = json_type(v, path)
    text = F.try_variant_get(v, path, "string")
    kinds = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"] + (["BOOLEAN"] if booleans else [])
    return (
        F.when(kind == "STRING", F.when(text.rlike(DECIMAL_TEXT), text.cast("double")))
        .when(kind.isin(*kinds) | kind.startswith("DECIMAL"), F.try_variant_get(v, path, "double"))
    )


def number_kind(v: Column | str, path: str) -> Column:
    """Classify how a numeric field arrives: number, numeric_text, null, absent or invalid."""
    v = _col(v)
    kind = json_type(v, path)
    text = F.try_variant_get(v, path, "string")
    return (
        F.when(kind.isNull(), F.lit("absent"))
        .when(kind == "VOID", F.lit("null"))
        .when(
            kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | kind.startswith("DECIMAL"),
            F.lit("number"),
        )
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT), F.lit("numeric_text"))
        .otherwise(F.lit("invalid"))
    )


def object_id(v: Column | str) -> Column:
    """The document ``_id``: ``$._id.$oid`` if it is text, else ``$._id`` if text."""
    return F.coalesce(text_at(v, "$._id.$oid"), text_at(v, "$._id"))


# An ISO-8601 instant: date, 'T', time with optional fraction, then 'Z' or an offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def instant_at(v: Column | str, path: str) -> Column:
    """An ISO-8601 instant at ``path`` or wrapped as ``{"$date": ...}``, else NULL."""
    text = F.coalesce(text_at(v, path), text_at(v, f"{path}.$date"))
    return F.when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))


def point_at(v: Column | str, path: str = "$.geometry") -> Column:
    """A GeoJSON Point with exactly two numeric coordinates as ``struct(lon, lat)``.

    Anything else (absent, a polygon, three coordinates, non-numeric text) gives
    NULL. Coordinates may be numbers or decimal text.
    """
    v = _col(v)
    is_point = text_at(v, f"{path}.type") == "Point"
    two = json_type(v, f"{path}.coordinates").startswith("ARRAY") & F.variant_get(
        v, f"{path}.coordinates[2]", "variant"
    ).isNull()
    lon = number_at(v, f"{path}.coordinates[0]", booleans=False)
    lat = number_at(v, f"{path}.coordinates[1]", booleans=False)
    ok = is_point & two & lon.isNotNull() & lat.isNotNull()
    return F.when(ok, F.struct(lon.alias("lon"), lat.alias("lat")))
