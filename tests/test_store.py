"""The fleet store: built once, followed load by load, and read without history."""

import os
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from castwatch.operators import forecast
from castwatch.operators import scoring as S
from castwatch.plans import  quality, refresh, scoring, store
from castwatch.schemas import FAILURE_LABELS, SENSORS
from castwatch.sources import layout, tables

from . import fixtures as X
from .conftest import data_dir


def land(df, path: str) -> None:
    """Add the rows as one more file of a table."""
    df.coalesce(1).write.mode("append").parquet(path)


def contents(df) -> dict:
    return {r["object"]: (r["rows"], r["newest"]) for r in df.collect()}


def files_of(spark, folder: str) -> dict:
    table = store.refresh_readings(spark, folder)["table"]
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}


def test_appends_broadcast_no_documents(spark, scratch_dir):
    raw = tables.metric_docs(spark, data_dir("sf0.001"))
    layout.append_metrics(spark, raw.filter("load_id % 2 = 0"), f"{scratch_dir}/stored")
    for path in (None, f"{scratch_dir}/stored"):
        decision = layout.decide_append(spark, raw, path)
        plan = spark._jvm.PythonSQLUtils.explainString(decision._jdf.queryExecution(), "formatted")
        sent = [step for step in plan.split("\n\n") if ") BroadcastExchange" in step]
        assert not [step for step in sent if "json_document" in step]


def test_loads_one_by_one_in_any_order_equal_all_at_once(spark, scratch_dir):
    source = data_dir("sf0.001")
    raw = tables.metric_docs(spark, source)
    want = contents(refresh.refresh_fleet_store(spark, source))
    loads = [raw.filter(F.col("load_id") % 3 == k) for k in (2, 0, 1)] + [raw.filter("load_id % 3 = 0")]
    for name in ("device_docs", "failure_labels"):
        tables.read_table(spark, source, name).write.parquet(f"{scratch_dir}/{name}.parquet")
    for load in loads:
        land(load, f"{scratch_dir}/metric_docs.parquet")
        found = contents(refresh.refresh_fleet_store(spark, scratch_dir))
    assert found == want
    plain = raw.toPandas().groupby("id")["created_on"].min()
    assert found["readings"] == (len(plain), plain.max().to_pydatetime())


def test_verdicts_of_one_class_fit_no_model(spark, scratch_dir):
    land(X.metric_docs(spark, [("a", X.at(1, 0), 1, X.reading("a", "M1"))]), f"{scratch_dir}/metric_docs.parquet")
    land(X.device_docs(spark, []), f"{scratch_dir}/device_docs.parquet")
    land(spark.createDataFrame([("a", "M1", X.at(2, 0), 0), ("gone", "M1", X.at(3, 0), 1)], FAILURE_LABELS), f"{scratch_dir}/failure_labels.parquet")
    assert contents(refresh.refresh_fleet_store(spark, scratch_dir)) == {"readings": (1, X.at(1, 0)), "devices": (0, None), "model": (1, X.at(2, 0))}
    with pytest.raises(ValueError, match="both classes"):
        scoring.failure_model(spark, scratch_dir)


def test_an_append_reads_only_files_that_can_hold_its_ids(spark, scratch_dir):
    # Made-up ids that begin with the time, as the store's own do.
    rows = spark.range(20_000).select(
        F.format_string("%024x", "id").alias("id"), F.timestamp_seconds(1704067200 + F.floor(F.col("id") / 100) * 60).alias("created_on"),
        F.lit(1).cast("long").alias("load_id"), F.lit("{}").alias("json_document"),
    )
    layout.append_metrics(spark, rows, f"{scratch_dir}/c")
    copies = layout.stored_copies(spark, f"{scratch_dir}/c", rows.filter("created_on >= '2024-01-01 03:19:00'"))
    assert copies.count() == 100
    copies.collect()
    scan = copies._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 1_000


def test_input_drift_equals_the_distance_of_the_two_distributions(spark):
    folder = data_dir("odd")
    found = {(r["hour"], r["sensor"]): (r["readings"], r["distance"]) for r in quality.model_input_drift(spark, folder).collect()}
    rows = store.stored_readings(spark, folder).drop("json_document").toPandas()
    judged = rows[rows["id"].isin(tables.failure_labels(spark, folder).toPandas()["reading_id"])]
    want = {}
    for hour, group in rows.groupby(rows["created_on"].dt.floor("h")):
        for sensor in SENSORS:
            now, learned = (np.sort(side[sensor].dropna().to_numpy()) for side in (group, judged))
            if len(now):
                at = np.concatenate([now, learned])
                shares = [np.searchsorted(side, at, side="right") / len(side) for side in (now, learned)]
                want[hour.to_pydatetime(), sensor] = (len(now), pytest.approx(np.abs(shares[0] - shares[1]).max()))
    assert found == want and len(want) > 12


def test_each_episode_is_explained_by_all_sensors(spark):
    folder = data_dir("sf0.01")
    episodes = scoring.failure_episodes(spark, folder).toPandas()
    found = scoring.explain_failure_episodes(spark, folder).toPandas()
    assert sorted(zip(episodes["id_machine"], episodes["started"])) == sorted(set(zip(found["id_machine"], found["started"]))) and len(episodes)
    for _, rows in found.groupby(["id_machine", "started"]):
        rows = rows.sort_values(["effect", "sensor"], ascending=[False, True])
        assert sorted(rows["sensor"]) == sorted(SENSORS) and list(rows["place"]) == list(range(1, 13))
    assert (found["effect"][found["present"] == 0] == 0).all() and found["effect"].between(-0.2, 1).all()
    # The mean probability without one sensor, worked out alone.
    model, first = scoring.failure_model(spark, folder)[0], episodes.iloc[0]
    alarms = scoring.T.flatten(store.stored_readings(spark, folder), keep=["created_on"]).filter(F.col("id_machine") == first["id_machine"])
    alarms = S.failure_probability(alarms, model).filter("p_failure >= 0.8").filter(F.col("created_on").between(first["started"], first["ended"]))
    without = S.failure_probability(alarms.withColumn("cathode_voltage", F.lit(None).cast("double")), model, "p").agg(F.avg(F.col("p_failure") - F.col("p"))).first()[0]
    row = found[(found["id_machine"] == first["id_machine"]) & (found["started"] == first["started"]) & (found["sensor"] == "cathode_voltage")]
    assert row["effect"].iloc[0] == pytest.approx(without)


def test_forecast_asks_what_the_next_hour_brought(spark):
    found = scoring.forecast_failures(spark, data_dir("odd")).toPandas()
    folder = data_dir("odd")
    labels = tables.failure_labels(spark, folder).toPandas().sort_values(["labeled_at", "failed"]).groupby("reading_id")["failed"].last()
    rows = store.stored_readings(spark, folder).select("id", "id_machine", "created_on").toPandas().dropna(subset=["id_machine"])
    rows = rows[rows["id"].isin(labels.index)].assign(failed=lambda r: r["id"].map(labels))
    want = {}
    for r in rows[rows["failed"] == 0].itertuples():
        later = rows[(rows["id_machine"] == r.id_machine) & (rows["created_on"] > r.created_on) & (rows["created_on"] <= r.created_on + timedelta(hours=1))]
        if len(later):
            want[r.id] = later["failed"].max()
    assert dict(zip(found["reading_id"], found["fails_soon"])) == want and len(found) == len(want)
    assert found["p_fails_soon"].between(0, 1).all()


def test_last_hour_holds_whole_steps_before_the_reading(spark):
    # Made-up values, one each ten minutes; the last is the reading itself.
    rows = [("M1", X.at(10 * i, 5), *[float(i)] * 12) for i in range(6)] + [("M1", X.at(0, 5).replace(hour=1), *[9.0] * 12), ("M2", X.at(0, 5), *[4.0] * 12)]
    table = spark.createDataFrame(rows, "id_machine string, created_on timestamp, " + ", ".join(f"{s} double" for s in S.FEATURES))
    found = forecast.with_last_hour(table, table).toPandas().set_index(["id_machine", "created_on"])["iron_fe_before"]
    assert found["M1", pd.Timestamp(X.at(0, 5).replace(hour=1))] == 2.5 and found["M1", pd.Timestamp(X.at(20, 5))] == 0.5 and found["M2"].tolist() == [4.0]
