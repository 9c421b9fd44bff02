"""Stored collection: first arrival wins, any load order, reruns, layout and pruning."""

from pyspark.sql import functions as F

from castwatch.operators import telemetry as T
from castwatch.plans import reference_sql
from castwatch.plans.telemetry import merge_latest, upsert_loads
from castwatch.sources import layout, tables
from castwatch.sources.collection import collection, first_arrivals

from .compare import assert_same_bag, duckdb_rows
from .conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.select("id", "created_on", "load_id", "id_machine", "time_bucket", "json_document").collect()),
                  key=str)


def test_any_order_of_loads_gives_the_same_collection(spark, scratch_dir):
    raw = tables.metric_docs(spark, data_dir("odd"))
    loads = [raw.filter(F.col("load_id") % 3 == k) for k in range(3)]
    forward, backward = f"{scratch_dir}/fwd", f"{scratch_dir}/bwd"
    for part in loads:
        layout.append_metrics(spark, part, forward)
    for part in reversed(loads):
        layout.append_metrics(spark, part, backward)
    layout.append_metrics(spark, raw, backward)  # a full replay adds nothing
    want = duckdb_rows(data_dir("odd"), reference_sql("append_metrics"))
    assert_same_bag(layout.read_collection(spark, forward).select(*want.columns), want)
    assert _rows(layout.read_collection(spark, forward)) == _rows(layout.read_collection(spark, backward))


def test_documents_that_arrive_once_are_not_moved(spark):
    rows = spark.range(40, numPartitions=4).select(
        F.concat(F.lit("r"), F.greatest("id", F.lit(1))).alias("id"), F.timestamp_seconds(F.col("id") + 1).alias("created_on"),
        F.lit(0).cast("long").alias("load_id"), F.lit("{}").alias("json_document"), F.spark_partition_id().alias("part"),
    ).localCheckpoint()
    found = first_arrivals(rows.drop("part")).withColumn("now", F.spark_partition_id()).join(rows.select("id", "part", "created_on"), ["id", "created_on"]).collect()
    assert len(found) == 39  # r1 arrives twice
    assert [r["created_on"].second for r in found if r["id"] == "r1"] == [1]
    assert all(r["now"] == r["part"] for r in found if r["id"] != "r1")


def test_time_filter_prunes_partitions(spark, scratch_dir):
    stored = collection(tables.metric_docs(spark, data_dir("sf0.001")))
    out = layout.partition_by_time(spark, stored, f"{scratch_dir}/p")
    recent = T.recent(out, "2026-03-02 23:59:50", "10 seconds", bucket_seconds=60)
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time_bucket" in plan
    assert recent.count() == T.recent(stored, "2026-03-02 23:59:50", "10 seconds").count()


def test_clustered_layout_keeps_rows_and_sorts_each_range(spark, scratch_dir):
    stored = collection(tables.metric_docs(spark, data_dir("sf0.001")))
    by_time = layout.partition_by_time(spark, stored, f"{scratch_dir}/p")
    clustered = layout.cluster_by_time_device(spark, by_time, f"{scratch_dir}/c")
    assert sorted(clustered.select("id").collect()) == sorted(stored.select("id").collect())
    one_file = clustered.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.collect_list(F.struct("created_on", "id_machine")).alias("rows")
    )
    for r in one_file.limit(5).collect():
        times = [x["created_on"] for x in r["rows"]]
        assert times == sorted(times, reverse=True)


def test_upsert_load_by_load_equals_one_merge(spark, scratch_dir):
    stored = collection(tables.metric_docs(spark, data_dir("sf0.001"))).filter("id_machine is not null")
    rows = T.flatten(stored, keep=["id", "created_on", "load_id"])
    loads = sorted(r[0] for r in rows.select("load_id").distinct().collect())
    table = f"{scratch_dir}/state"
    groups = [loads[i::7] for i in range(7)]
    for g in groups:
        upsert_loads(spark, table, rows.filter(F.col("load_id").isin(g)).drop("load_id"))
    again = upsert_loads(spark, table, rows.filter(F.col("load_id").isin(groups[0])).drop("load_id"))
    once = merge_latest(None, rows.drop("load_id"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_bucket_bound_keeps_every_row_near_the_floor(spark, scratch_dir):
    import datetime as dt

    from .fixtures import metric_docs, reading

    # Made-up readings on both sides of the layout floor and of a minute boundary.
    times = [dt.datetime(2021, 8, 31, 23, 59, 58), dt.datetime(2021, 9, 1, 0, 0, 0),
             dt.datetime(2021, 9, 1, 0, 0, 59), dt.datetime(2021, 9, 1, 0, 1, 0), dt.datetime(2020, 1, 1)]
    raw = metric_docs(spark, [(f"r{i}", t, 1, reading(f"r{i}", "M")) for i, t in enumerate(times)])
    stored = layout.partition_by_time(spark, collection(raw), f"{scratch_dir}/p")
    for as_of, horizon in [("2021-09-01 00:00:05", "10 seconds"), ("2021-09-01 00:01:00", "1 second"),
                           ("2021-09-01 00:00:00", "1 day")]:
        got = sorted(r["id"] for r in T.recent(stored, as_of, horizon, bucket_seconds=60).collect())
        want = sorted(r["id"] for r in T.recent(collection(raw), as_of, horizon).collect())
        assert got == want
