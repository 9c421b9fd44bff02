"""Compare two copies of a document collection field by field."""

from __future__ import annotations

import json
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from castwatch.functions import json as J

FIELDS = ["id_machine", "country", "state", "city", "geometry"]


def _same(a, b) -> bool:
    if type(a) is not type(b):
        return False
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return len(a) == len(b) and all(map(_same, a, b))
    return a == b


def same_value(a: str, b: str) -> bool:
    """Whether two JSON texts hold the same value: ``1`` and ``1.0`` do, ``1`` and ``"1"`` or ``true`` don't."""
    return _same(*(json.loads(x, parse_int=Decimal, parse_float=Decimal) for x in (a, b)))


@F.pandas_udf(BooleanType())
def _equal(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([same_value(x, y) for x, y in zip(a, b)], dtype=bool)


def field_texts(documents: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """``id`` and each field as compact JSON text; what is absent, or in no valid document, is ``null``."""
    values = [F.coalesce(F.to_json(F.variant_get(J.PARSED, f"$.{f}", "variant")), F.lit("null")).alias(f) for f in fields]
    return J.with_parsed(documents).select("id", *values)


def differences(expected: DataFrame, actual: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """One row for each id on which two collections (``id``, ``json_document``) don't agree.

    ``difference`` is ``missing`` (only in ``expected``), ``extra`` (only in ``actual``) or ``changed``;
    then ``changed_fields`` names the fields. Most documents have equal texts and go early; only the
    others are compared value by value.
    """
    left = field_texts(expected, fields).select("id", F.struct(*fields).alias("a"))
    right = field_texts(actual, fields).distinct().select("id", F.struct(*fields).alias("b"))
    both = left.join(right, "id", "full")
    alone = both.filter("a is null or b is null").select(
        "id", F.when(F.col("b").isNull(), "missing").otherwise("extra").alias("difference"), F.lit(None).cast("string").alias("changed_fields")
    )
    unequal = left.join(right, "id").filter("a != b")
    named = [F.when(~_equal(f"a.{f}", f"b.{f}"), F.lit(f)) for f in fields]
    changed = unequal.select("id", F.lit("changed").alias("difference"), F.concat_ws(",", *named).alias("changed_fields"))
    return alone.unionByName(changed.filter("changed_fields != ''"))
