"""Typed field access on JSON text: numbers, text, ids, instants and points."""

import datetime as dt

from pyspark.sql import functions as F

from castwatch.functions import json as J


def _one(spark, doc, expr):
    df = spark.createDataFrame([(doc,)], "doc string")
    return df.select(expr(J.parse("doc")).alias("v")).first()["v"]


def test_number_rules(spark):
    doc = '{"a": 1.50, "b": "151.3", "c": "x", "d": true, "e": false, "f": null, "g": "", "h": "n/a", "i": 7, "j": [1], "k": " 7 ", "l": "NaN"}'
    got = {k: _one(spark, doc, lambda v, k=k: J.number_at(v, f"$.{k}")) for k in "abcdefghijkl"}
    assert got == {"a": 1.5, "b": 151.3, "c": None, "d": 1.0, "e": 0.0, "f": None, "g": None, "h": None,
                   "i": 7.0, "j": None, "k": None, "l": None}
    assert _one(spark, doc, lambda v: J.number_at(v, "$.missing")) is None


def test_text_is_exact_and_typed(spark):
    doc = '{"s": "Ardent Reach ", "n": 5, "u": "\\u00cele", "z": null, "o": {"x": 1}}'
    assert _one(spark, doc, lambda v: J.text_at(v, "$.s")) == "Ardent Reach "
    assert _one(spark, doc, lambda v: J.text_at(v, "$.n")) is None
    assert _one(spark, doc, lambda v: J.text_at(v, "$.u")) == "Île"
    assert _one(spark, doc, lambda v: J.text_at(v, "$.z")) is None
    assert _one(spark, doc, lambda v: J.text_at(v, "$.o")) is None
    assert _one(spark, doc, lambda v: J.text_at(v, "$.S")) is None  # paths are case-sensitive


def test_object_id_forms(spark):
    assert _one(spark, '{"_id": {"$oid": "abc"}}', J.object_id) == "abc"
    assert _one(spark, '{"_id": "abc"}', J.object_id) == "abc"
    assert _one(spark, '{"_id": 5}', J.object_id) is None
    assert _one(spark, '{"x": 1}', J.object_id) is None


def test_instants(spark):
    def get(v):
        return J.instant_at(v, "$.t")

    assert _one(spark, '{"t": "2026-03-01T23:59:59.317Z"}', get) == dt.datetime(2026, 3, 1, 23, 59, 59, 317000)
    assert _one(spark, '{"t": {"$date": "2026-03-01T23:59:59Z"}}', get) == dt.datetime(2026, 3, 1, 23, 59, 59)
    assert _one(spark, '{"t": "yesterday"}', get) is None
    assert _one(spark, '{"t": null}', get) is None


def test_points(spark):
    def point(doc):
        p = _one(spark, doc, lambda v: J.point_at(v))
        return None if p is None else (p["lon"], p["lat"])

    assert point('{"geometry": {"type": "Point", "coordinates": [1.5, -2]}}') == (1.5, -2.0)
    assert point('{"geometry": {"type": "Point", "coordinates": ["1.5", "2"]}}') == (1.5, 2.0)
    assert point('{"geometry": {"type": "Point", "coordinates": [1, 2, 3]}}') is None
    assert point('{"geometry": {"type": "Point", "coordinates": [1]}}') is None
    assert point('{"geometry": {"type": "Polygon", "coordinates": [[[1, 2], [3, 4], [1, 2]]]}}') is None
    assert point('{"geometry": {"type": "Point", "coordinates": ["x", 2]}}') is None
    assert point("{}") is None


def test_non_objects_read_as_null(spark):
    # Made-up broken documents: truncated text, an array, a scalar, repeated keys.
    for doc in ['{"id_machine": "M1"', '["M1"]', '"M1"', '{"id_machine": "M1", "id_machine": "M2"}']:
        df = spark.createDataFrame([(doc,)], "doc string")
        parsed = J.parse("doc")
        row = df.select(J.is_object("doc", parsed).alias("o"), J.text_at(parsed, "$.id_machine").alias("m")).first()
        assert row["o"] is not True and row["m"] is None
    df = spark.createDataFrame([('  {"a": 1}',)], "doc string")
    assert df.select(J.is_object("doc", J.parse("doc"))).first()[0] is True
    assert df.select(F.lit(1)).count() == 1
