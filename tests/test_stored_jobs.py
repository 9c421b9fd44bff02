"""Hourly statistics, migration differences and the replayed map against plain computations."""

import json

import pandas as pd
import pytest

from castwatch.operators import reconcile
from castwatch.plans import documents, reference_sql, rollup, sketches
from castwatch.schemas import SENSORS
from castwatch.sources import tables
from tests import fixtures as X
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def plain_rollup(folder: str) -> dict:
    rows = duckdb_rows(folder, reference_sql("conform_metrics")).sort_values("created_on").drop_duplicates("id")
    rows = rows.assign(hour=pd.to_datetime(rows["created_on"]).dt.floor("h"))
    long = rows.melt(["id_machine", "hour"], SENSORS, "sensor").dropna()
    found = long.groupby(["id_machine", "hour", "sensor"])["value"].agg(["count", "min", "max", "mean"])
    return {k: tuple(v) for k, v in zip(found.index, found.itertuples(index=False))}


def as_dict(df) -> dict:
    return {(r["id_machine"], pd.Timestamp(r["hour"]), r["sensor"]): tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_hourly_rollup(spark, folder):
    want, found = plain_rollup(data_dir(folder)), as_dict(rollup.hourly_sensor_rollup(spark, data_dir(folder)))
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)
    n = sum(r["n"] for r in sketches.sensor_quantiles_approx(spark, data_dir(folder)).collect())
    assert n == sum(v[0] for v in found.values())


def test_rollup_is_the_same_in_any_order_of_loads(spark, scratch_dir):
    loads = [
        [("a", X.at(5, 0), 1, X.reading("a", "M1")), ("b", X.at(6, 0), 1, X.reading("b", "M1", {"iron_fe": 4.0}))],
        [("a", X.at(5, 0).replace(hour=3), 2, X.reading("a", "M1"))],
        [("c", X.at(5, 0).replace(hour=3), 3, X.reading("c", None))],
    ]
    want = as_dict(rollup.add_load(spark, X.metric_docs(spark, sum(loads, [])), f"{scratch_dir}/all"))
    for name, order in (("forward", [0, 1, 2]), ("backward", [2, 1, 1, 0])):
        for i in order:
            found = rollup.add_load(spark, X.metric_docs(spark, loads[i]), f"{scratch_dir}/{name}")
        assert as_dict(found) == want and len(want) == 12


def test_differences_between_two_collections(spark):
    place = {"type": "Point", "coordinates": [1, 2.5]}
    old = {"same": {"city": "A", "geometry": place}, "moved": {"city": "A", "geometry": place}, "gone": {}, "text": {"city": "1", "state": True}}
    new = {"same": {"geometry": {"coordinates": [1.0, 25e-1], "type": "Point"}, "city": "A", "state": None, "other": 3}, "new": {},
           "moved": {"city": "a", "geometry": {**place, "coordinates": [2.5, 1]}}, "text": {"city": 1, "state": 1}}
    a, b = (spark.createDataFrame([(k, json.dumps(v)) for k, v in side.items()], "id string, json_document string") for side in (old, new))
    found = {r["id"]: (r["difference"], r["changed_fields"]) for r in reconcile.differences(a, b).collect()}
    assert found == {"moved": ("changed", "city,geometry"), "gone": ("missing", None), "new": ("extra", None), "text": ("changed", "state,city")}
    assert reconcile.differences(a, a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_migration_lists_each_id_once(spark, folder):
    path = data_dir(folder)
    found = documents.reconcile_device_migration(spark, path).toPandas()
    assert found["id"].is_unique
    stored = {r["id"] for r in tables.device_docs(spark, path).collect()}
    assert set(found["id"][found["difference"] != "missing"]) <= stored
    assert not set(found["id"][found["difference"] == "missing"]) & stored
