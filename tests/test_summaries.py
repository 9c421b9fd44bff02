"""Running totals, dropouts, history and sketches against brute-force answers."""

import datetime as dt
import math

import pytest

from castwatch.operators import load_stats as LS
from castwatch.operators import telemetry as T
from castwatch.plans import loads, reference_sql, sketches, telemetry
from castwatch.sources import tables
from castwatch.sources.collection import collection

from .compare import assert_same_bag, duckdb_rows
from .conftest import data_dir


def test_running_total_across_slices(spark):
    folder = data_dir("sf0.01")
    per_load = loads.load_throughput(spark, folder)
    got = LS.running_total(per_load, initial=100, slice_seconds=600)
    sql = reference_sql("running_total").replace("CAST(0 + sum", "CAST(100 + sum")
    assert_same_bag(got, duckdb_rows(folder, sql))


def test_dropouts_across_slices(spark):
    folder = data_dir("odd")
    got = T.dropouts(collection(tables.metric_docs(spark, folder)), "10 seconds", slice_seconds=60)
    assert_same_bag(got, duckdb_rows(folder, reference_sql("machine_dropouts")))


def test_history_with_a_horizon_longer_than_a_step(spark):
    folder = data_dir("sf0.001")
    got = telemetry.current_metrics_history(spark, folder, horizon="2 minutes")
    sql = reference_sql("current_metrics_history").replace("INTERVAL 10 SECOND", "INTERVAL 2 MINUTE")
    assert_same_bag(got, duckdb_rows(folder, sql))


def test_zero_elapsed_load_has_null_rates(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("a", t, 1, "{}"), ("b", t, 1, "{}é")], "id string, created_on timestamp, load_id long, json_document string")
    row = LS.throughput(df).first()
    assert row["docs"] == 2 and row["bytes"] == 2 + 4 and row["elapsed_seconds"] == 0.0
    assert row["docsPerSecond"] is None and row["megaBytesPerSecond"] is None


def test_last_total_of_empty_statistics_is_zero(spark):
    empty = tables.load_stats(spark, data_dir("sf0.001")).limit(0)
    assert [tuple(r) for r in LS.last_total(empty).collect()] == [(0,)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    got = sketches.sensor_quantiles_approx(spark, path).collect()
    stored = collection(tables.metric_docs(spark, path))
    flat = T.flatten(stored).withColumnRenamed("flue_gas_temperature", "flue_gaz_temperature")
    values = {}
    for row in flat.filter("id_machine is not null").collect():
        for sensor, v in row.asDict().items():
            if sensor != "id_machine" and v is not None:
                values.setdefault((row["id_machine"], sensor), []).append(v)
    assert {(r["id_machine"], r["sensor"]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r["id_machine"], r["sensor"])])
        n = len(vals)
        assert r["n"] == n
        for q, reported in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == reported]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_per_hour_within_five_percent(spark):
    path = data_dir("sf0.01")
    got = {r["hour"]: r["machines"] for r in sketches.distinct_machines_per_hour_approx(spark, path).collect()}
    exact = {}
    for row in T.flatten(tables.metric_docs(spark, path), keep=["created_on"]).select("created_on", "id_machine").collect():
        if row["id_machine"] is not None:
            hour = row["created_on"].replace(minute=0, second=0, microsecond=0)
            exact.setdefault(hour, set()).add(row["id_machine"])
    assert set(got) == set(exact)
    for hour, machines in exact.items():
        assert abs(got[hour] - len(machines)) <= 0.05 * len(machines)
