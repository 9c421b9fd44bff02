"""Grouping and JSON rendering rules on hand-built device documents."""

import datetime as dt
import json

from castwatch.operators import devices as D
from castwatch.sources import layout
from castwatch.sources.collection import collection

from .fixtures import device, device_docs, metric_docs, reading


def _docs(spark, counts):
    rows = []
    n = 0
    for state, k in counts.items():
        for _ in range(k):
            n += 1
            rows.append(device(f"{n:024x}", f"M{n}", state=state))
    return device_docs(spark, rows)


def test_more_than_is_strict(spark):
    docs = _docs(spark, {"Fifty": 50, "FiftyOne": 51, "Small": 3})
    assert [tuple(r) for r in D.count_by(docs, "state", 50).collect()] == [("FiftyOne", 51)]
    assert [tuple(r) for r in D.count_by(docs, "state").collect()] == [("FiftyOne", 51), ("Fifty", 50), ("Small", 3)]


def test_null_state_is_one_group_sorted_last_and_rendered_as_null(spark):
    docs = _docs(spark, {"B": 60, None: 60, "A": 60, "C": 70})
    top = D.top_groups(docs, "state", k=3, more_than=50)
    assert [tuple(r) for r in top.collect()] == [("C", 70), ("A", 60), ("B", 60)]
    everything = D.top_groups(docs, "state", k=4, more_than=50)
    assert [r["state"] for r in everything.collect()] == ["C", "A", "B", None]
    objects = [json.loads(r["doc"]) for r in D.json_objects(everything).collect()]
    assert {"state": None, "machinesDeployed": 60} in objects
    folded = json.loads(D.json_array_agg(everything).first()["doc"])
    assert [o["state"] for o in folded] == ["C", "A", "B", None]
    arrays = [json.loads(r["doc"]) for r in D.json_arrays(everything).collect()]
    assert all(len(a) == 1 for a in arrays)


def test_no_group_folds_to_null(spark):
    docs = _docs(spark, {"A": 2})
    assert D.json_array_agg(D.top_groups(docs, "state")).collect()[0]["doc"] is None


def test_rows_before_the_floor_share_one_range(spark, scratch_dir):
    times = [dt.datetime(2020, 1, 1), dt.datetime(2021, 8, 31, 23, 59, 59), dt.datetime(2021, 9, 1),
             dt.datetime(2021, 9, 1, 0, 1, 30)]
    raw = metric_docs(spark, [(f"r{i}", t, 1, reading(f"r{i}", "M")) for i, t in enumerate(times)])
    stored = layout.partition_by_time(spark, collection(raw), f"{scratch_dir}/p")
    floor = int(dt.datetime(2021, 9, 1, tzinfo=dt.timezone.utc).timestamp())
    got = {r["id"]: r["time_bucket"] for r in stored.collect()}
    assert got == {"r0": floor - 60, "r1": floor - 60, "r2": floor, "r3": floor + 60}
