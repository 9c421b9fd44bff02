"""JSON-lines dumps: import rules, export, and the round trip."""

import json

from pyspark.sql import functions as F

from castwatch.plans import documents
from castwatch.sources import documents as docs
from castwatch.sources import tables

from .conftest import data_dir


def _values(rows):
    return sorted(json.dumps(json.loads(r), sort_keys=True) for r in rows)


def test_import_rules(spark, scratch_dir):
    # Made-up dump lines: a valid line, its exact copy, a second document with the same id,
    # a truncated line, a repeated key, a blank line and a document without an id.
    lines = [
        (1, '{"_id": {"$oid": "a1"}, "id_machine": "M1"}'),
        (2, '{"_id": {"$oid": "a1"}, "id_machine": "M1"}'),
        (3, '{"_id": "a1", "id_machine": "M1-moved"}'),
        (4, '{"_id": {"$oid": "a2"}, "id_machine": "M2"'),
        (5, '{"_id": {"$oid": "a3"}, "id_machine": "M3", "id_machine": "M3b"}'),
        (6, "   "),
        (7, '{"id_machine": "M7"}'),
        (0, '{"_id": "a9", "id_machine": "M9"}'),
    ]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    coll, rejects = docs.import_documents(spark, df, f"{scratch_dir}/c", f"{scratch_dir}/r")
    got = {r["id"]: json.loads(r["json_document"])["id_machine"] for r in coll.collect()}
    assert set(got) - {k for k in got if len(k) == 24} == {"a1", "a9"}
    assert got["a1"] == "M1"
    assert sorted(v for k, v in got.items() if len(k) == 24) == ["M7"]
    assert sorted((r["line_no"], r["reason"]) for r in rejects.collect()) == [
        (3, "duplicate_id"), (4, "not_one_json_object"), (5, "not_one_json_object")
    ]
    coll2, rejects2 = docs.import_documents(spark, df, f"{scratch_dir}/c", f"{scratch_dir}/r")
    assert coll2.count() == coll.count() and rejects2.count() == rejects.count()


def test_export_then_import_is_lossless(spark, scratch_dir):
    folder = data_dir("sf0.01")
    lines = documents.export_device_collection(spark, folder, f"{scratch_dir}/dump")
    devices = tables.device_docs(spark, folder)
    assert lines.count() == devices.count()
    numbered = lines.withColumn("line_no", F.monotonically_increasing_id())
    coll, _ = docs.import_documents(spark, numbered, f"{scratch_dir}/c", f"{scratch_dir}/r")
    by_oid = devices.select(F.to_json(F.try_parse_json("json_document")).alias("d"))
    assert coll.count() == coll.select("id").distinct().count()
    assert _values(r["json_document"] for r in coll.collect()) == _values(set(r["d"] for r in by_oid.collect()))


def test_import_of_the_dump_table(spark):
    out = documents.import_device_dump(spark, data_dir("odd"))
    rows = out.collect()
    assert len(rows) == len({r["id"] for r in rows})
    assert all(json.loads(r["json_document"]) for r in rows)
