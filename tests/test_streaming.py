"""Streams: several micro-batches, a stop and restart, a replayed batch; final state equals batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from castwatch import streaming
from castwatch.operators import telemetry as T
from castwatch.plans import reference_sql
from castwatch.plans.scoring import failure_model
from castwatch.sources import tables
from castwatch.sources.collection import collection
from castwatch.sources.layout import read_collection
from castwatch.streaming import FleetStream, count_minutes, minute_counts, stream_table

from . import fixtures as X
from .compare import assert_same_bag, duckdb_rows
from .conftest import data_dir


def _land_in_parts(spark, folder, target, parts):
    """Write the reading table as ``parts`` files in load order, as a loader would land them."""
    raw = tables.metric_docs(spark, folder)
    bounds = raw.agg(F.min("load_id"), F.max("load_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for k in range(parts):
        part = raw.filter((F.col("load_id") >= lo + k * step) & (F.col("load_id") < lo + (k + 1) * step))
        path = f"{target}/metric_docs.parquet/part-{k:03d}"
        part.coalesce(1).write.parquet(path + "-dir")
        paths.append(path)
    return raw


def _flatten_dirs(target):
    # Move each single-file write to a flat file name inside the landing folder.
    base = f"{target}/metric_docs.parquet"
    for name in sorted(os.listdir(base)):
        d = os.path.join(base, name)
        if name.endswith("-dir"):
            for f in os.listdir(d):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(d, f), os.path.join(base, name[:-4] + ".parquet"))


def _undo_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.rename(os.path.join(commits, str(last)), os.path.join(commits, f"undone-{last}"))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.rename(crc, os.path.join(commits, f"undone-{last}.crc"))
    return last


@pytest.mark.parametrize("folder", ["odd"])
def test_ingest_survives_restart_and_replay(spark, scratch_dir, folder):
    landing = f"{scratch_dir}/landing"
    _land_in_parts(spark, data_dir(folder), landing, 4)
    _flatten_dirs(landing)
    registered = spark.createDataFrame([("M00000001",)], "id_machine string")
    fleet = FleetStream(f"{scratch_dir}/fleet", registered=registered, stages={"ingest", "statistics"})
    checkpoint = f"{scratch_dir}/fleet/checkpoint"
    fleet.start(spark, stream_table(spark, landing, "metric_docs", max_files_per_trigger=2), checkpoint)
    followed = ["id", "created_on", "id_machine"]
    fleet.follow(fleet.readings(spark).select(*followed))
    # Pretend the last micro-batch crashed after writing: Spark will run it again.
    _undo_last_commit(checkpoint)
    fleet.start(spark, stream_table(spark, landing, "metric_docs", max_files_per_trigger=1), checkpoint)
    fleet.follow(fleet.readings(spark).select(*followed))
    want = duckdb_rows(data_dir(folder), reference_sql("append_metrics"))
    assert_same_bag(read_collection(spark, fleet.collection).select(*want.columns), want)
    stats = fleet.statistics(spark).orderBy("batch").collect()
    assert sum(r["docs"] for r in stats) == tables.metric_docs(spark, data_dir(folder)).count()
    assert stats[-1]["total"] == sum(r["docs"] for r in stats)
    # At the end, the machines still current are those heard from within lateness + horizon
    # (10 s + 10 s) of the newest arrival; their rows equal the batch view's.
    latest = fleet.latest(spark)
    stored = collection(tables.metric_docs(spark, data_dir(folder)))
    newest = stored.agg(F.max("created_on")).first()[0]
    cutoff = newest - dt.timedelta(seconds=20)
    batch_latest = T.latest_per_key(stored).select("id_machine", "id", "created_on").collect()
    want_latest = sorted(tuple(r) for r in batch_latest if r["created_on"] >= cutoff)
    assert sorted(tuple(r) for r in latest.select("id_machine", "id", "created_on").collect()) == want_latest
    silent = {r["id_machine"] for r in fleet.silences(spark).collect()}
    seen = {r["id_machine"] for r in stored.filter("id_machine is not null").select("id_machine").distinct().collect()}
    assert silent and silent | {r[0] for r in want_latest} == seen


def _plans_written(spark, monkeypatch):
    """From now on, the plan of every table that is written, in streams too."""
    plans, frame = [], type(spark.range(0))
    write = frame.write.fget

    def noted(df):
        plans.append(spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
        return write(df)

    monkeypatch.setattr(frame, "write", property(noted))
    return plans


def _broadcast_documents(plans):
    return [step for plan in plans for step in plan.split("\n\n") if ") BroadcastExchange" in step and "json_document" in step]


def test_ingest_broadcasts_no_documents(spark, scratch_dir, monkeypatch):
    plans = _plans_written(spark, monkeypatch)
    found = streaming.stream_ingest_metrics(spark, data_dir("sf0.001"), f"{scratch_dir}/fleet")
    assert found.count() and plans and not _broadcast_documents(plans)


def test_latest_readings_broadcast_no_documents(spark, scratch_dir, monkeypatch):
    plans = _plans_written(spark, monkeypatch)
    found = streaming.stream_latest_per_device(spark, data_dir("sf0.001"), f"{scratch_dir}/fleet")
    assert found.count() and plans and not _broadcast_documents(plans)


def test_load_statistics_broadcast_no_documents(spark, scratch_dir, monkeypatch):
    plans = _plans_written(spark, monkeypatch)
    found = streaming.stream_load_statistics(spark, data_dir("sf0.001"), f"{scratch_dir}/fleet")
    assert found.count() and plans and not _broadcast_documents(plans)


def test_minute_counts_equal_batch(spark, scratch_dir):
    folder = data_dir("sf0.001")
    landing = f"{scratch_dir}/landing"
    _land_in_parts(spark, folder, landing, 3)
    _flatten_dirs(landing)
    state = f"{scratch_dir}/counts"
    count_minutes(spark, stream_table(spark, landing, "metric_docs", 1), state, f"{state}/cp", lateness="1 day")
    _undo_last_commit(f"{state}/cp")
    count_minutes(spark, stream_table(spark, landing, "metric_docs", 1), state, f"{state}/cp", lateness="1 day")
    sql = """WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM metric_docs),
    docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) THEN j0 END AS j FROM src)
    SELECT time_bucket(INTERVAL 1 MINUTE, created_on) AT TIME ZONE 'UTC' AS window_start, count(*) AS rows,
           count(DISTINCT id) AS readings,
           count(DISTINCT CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END) AS machines
    FROM docs GROUP BY 1"""
    assert_same_bag(minute_counts(spark, state), duckdb_rows(folder, sql))


def test_ties_silence_and_return(spark, scratch_dir):
    def follow(*rows):
        made_up = [(i, X.at(0, second), machine, value) for i, second, machine, value in rows]
        spark.createDataFrame(made_up, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        fleet.follow(spark.readStream.schema(schema).parquet(f"{scratch_dir}/in"))
        silent = sorted((r["id_machine"], r["last_seen"]) for r in fleet.silences(spark).collect())
        return sorted((r["id_machine"], r["id"], r["x"]) for r in fleet.latest(spark).collect()), silent

    schema = "id string, created_on timestamp, id_machine string, x double"
    fleet = FleetStream(f"{scratch_dir}/fleet")
    assert follow(("a", 0, "M1", 1.0), ("b", 0, "M1", None), ("z", 0, None, 1.0)) == ([("M1", "a", 1.0), ("M1", "b", None)], [])
    # Earlier readings and copies change nothing; M2 comes so much later that M1 has fallen silent.
    assert follow(("a", 9, "M1", 1.0), ("c", 21, "M2", 2.0)) == ([("M2", "c", 2.0)], [("M1", X.at(0, 0))])
    assert follow(("d", 22, "M1", 3.0)) == ([("M1", "d", 3.0), ("M2", "c", 2.0)], [("M1", X.at(0, 0))])
