"""Cases where rows were once lost, doubled or let through. All documents are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from castwatch.functions import json as J
from castwatch.operators import devices as D
from castwatch.operators import telemetry as T
from castwatch.plans import quality
from castwatch.sources.documents import import_documents
from castwatch.sources.layout import append_metrics
from castwatch.streaming import FleetStream
from tests import fixtures as X


@pytest.mark.parametrize(
    "text, valid",
    [('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
     ('{"a":1}] junk', False), ('{"a":1}} junk', False), ('{"a":1},"b":2', False), ('{"a":1,"a":2}', False), ("", False), (None, False)],
)
def test_text_around_an_object_makes_it_invalid(spark, text, valid):
    df = J.with_parsed(spark.createDataFrame([(text,)], "json_document string"))
    row = df.select(F.to_json(J.PARSED).alias("v")).first()
    assert (row["v"] is not None) == valid
    assert not valid or json.loads(row["v"]) == json.loads(text)


def test_earlier_arrival_replaces_a_reading_alone_in_its_minute(spark, scratch_dir):
    late = X.metric_docs(spark, [("a", X.at(5, 0), 2, X.reading("a", "M1"))])
    early = X.metric_docs(spark, [("a", X.at(1, 0), 1, X.reading("a", "M1"))])
    path = f"{scratch_dir}/collection"
    for batch in (late, early, late):
        stored = append_metrics(spark, batch, path)
    assert [r["created_on"] for r in stored.collect()] == [X.at(1, 0)]


def test_stream_restores_what_a_redelivered_reading_had_displaced(spark, scratch_dir):
    fleet = FleetStream(f"{scratch_dir}/fleet", stages={"ingest"})
    batches = [[("r0", X.at(4, 59), 1, X.reading("r0", "M1"))], [("r1", X.at(5, 0), 2, X.reading("r1", "M1"))], [("r1", X.at(1, 0), 0, X.reading("r1", "M1"))]]
    for number, rows in enumerate(batches):
        fleet.process(spark, X.metric_docs(spark, rows), number)
        fleet.follow(fleet.readings(spark).select("id", "created_on", "id_machine"), horizon="1 hour")
    assert [(r["id"], r["created_on"]) for r in fleet.latest(spark).collect()] == [("r0", X.at(4, 59))]


def test_two_documents_of_a_machine_stop_any_use_of_the_lookup(spark):
    points = D.device_points(X.device_docs(spark, [X.device("1", "M1"), X.device("2", "M1", lon=5.0)]))
    left = spark.createDataFrame([("M1", 1)], "id_machine string, n int")
    for use in (lambda d: d.count(), lambda d: d.select("n").collect()):
        with pytest.raises(Exception, match="more than one device document"):
            use(D.lookup_on_read(left, points))


def test_recent_reads_collections_of_any_range_width(spark):
    rows = spark.createDataFrame([("a", X.at(30, 0), 1704067200)], "id string, created_on timestamp, time_bucket long")
    assert T.recent(rows, X.at(30, 5), "10 seconds").count() == 1
    assert T.recent(rows, X.at(30, 5), "10 seconds", bucket_seconds=3600).count() == 1


def test_rejects_of_another_dump_and_changed_documents_are_recorded(spark, scratch_dir):
    def load(*lines):
        dump = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
        return import_documents(spark, dump, f"{scratch_dir}/devices", f"{scratch_dir}/rejects")

    load("broken", '{"_id":"x","city":"A"}')
    load("broken too", '{"_id":"x","city":"B"}')
    devices, rejects = load("broken too", '{"_id":"x","city":"B"}')
    assert devices.count() == 1
    assert sorted((r["line_no"], r["reason"]) for r in rejects.collect()) == [(1, "not_one_json_object"), (1, "not_one_json_object"), (2, "stored_id")]


def test_clean_readings_give_an_empty_quarantine(spark, scratch_dir):
    X.metric_docs(spark, [("a", X.at(1, 0), 1, X.reading("a", "M1"))]).write.parquet(f"{scratch_dir}/metric_docs.parquet")
    X.device_docs(spark, [X.device("1", "M1")]).write.parquet(f"{scratch_dir}/device_docs.parquet")
    assert quality.quarantine_bad_readings(spark, scratch_dir).collect() == []


def test_registrations_follow_each_other(spark):
    docs = [X.device("1", "M1", created=dt.datetime(2024, 1, 1)), X.device("2", "M1", created=dt.datetime(2024, 1, 3)), X.device("3", None), X.device("4", "M2", city=None)]
    rows = {r["id"]: r for r in D.registration_history(X.device_docs(spark, docs)).collect()}
    assert set(rows) == {"1", "2", "4"}
    assert rows["1"]["valid_to"] == rows["2"]["valid_from"] and rows["2"]["valid_to"] is None
    assert [rows[i]["violations"] for i in "124"] == [0, 0, 1]


def test_alarms_further_apart_than_the_gap_are_two_episodes(spark):
    rows = [("M1", X.at(0, 0), 0.8, 1), ("M1", X.at(10, 0), 0.9, None), ("M1", X.at(20, 1), 0.95, 0), ("M2", X.at(0, 0), 0.8, None)]
    alarms = spark.createDataFrame(rows, "id_machine string, created_on timestamp, probability double, failed int")
    found = sorted(tuple(r) for r in T.episodes(alarms).collect())
    assert found == [("M1", X.at(0, 0), X.at(10, 0), 2, 0.9, 1, 0), ("M1", X.at(20, 1), X.at(20, 1), 1, 0.95, 0, 1), ("M2", X.at(0, 0), X.at(0, 0), 1, 0.8, 0, 0)]
