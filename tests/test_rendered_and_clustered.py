"""Rendered device documents keep their values; clustered files keep one order within each time range."""

import datetime as dt
import json

from pyspark.sql import functions as F

from castwatch.operators import devices as D
from castwatch.sources import layout
from castwatch.sources.collection import first_arrivals, to_collection_rows

from . import fixtures


def test_rendered_documents_parse_to_the_same_value(spark):
    documents = ['{"b":null,"a":[1,{"x":"é\\n\\"q\\""}],"c":{"d":2.5,"e":[]},"f":true}', "{}", '[1,{"a":2}]', '"text"', '{"cut":', None]
    rows = fixtures.device_docs(spark, [(str(i), dt.datetime(2024, 1, 1), d) for i, d in enumerate(documents)])
    for render in (D.serialize, D.serialize_pretty):
        found = {r["id"]: r["text"] for r in render(rows).collect()}
        for i, document in enumerate(documents[:4]):
            assert json.loads(found[str(i)]) == json.loads(document)
        assert (found["4"], found["5"]) == ('{"cut":', None)
    assert len(found["0"].splitlines()) == 6


def test_machines_stay_in_order_across_the_files_of_a_range(spark, scratch_dir):
    rows = [(f"r{i * 37 % 400:03}", fixtures.at(i % 2, i % 3), 1, fixtures.reading("x", f"M{i % 50:02}" if i % 9 else None)) for i in range(400)]
    path = f"{scratch_dir}/clustered"
    layout.cluster_by_time_device(spark, to_collection_rows(first_arrivals(fixtures.metric_docs(spark, rows))), path, tasks=7)
    stored = spark.read.parquet(path).select("*", F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file"), F.monotonically_increasing_id().alias("at"))
    found = stored.orderBy("time_bucket", "file", "at").collect()
    assert len({r["id"] for r in found}) == len(found) > 100
    assert len({r["file"] for r in found}) > 2
    order = [(r["time_bucket"], -r["created_on"].timestamp(), r["id_machine"] is None, r["id_machine"] or "") for r in found]
    assert order == sorted(order)
