"""Back-test of the failure model against a plain statement of what was known before each hour."""

import datetime as dt

from castwatch.operators import scoring as S
from castwatch.plans import scoring
from castwatch.sources import tables

from .conftest import data_dir


def test_each_hour_is_judged_by_what_was_known_before_it(spark):
    folder = data_dir("sf0.01")
    labels = tables.failure_labels(spark, folder).toPandas().sort_values(["labeled_at", "failed"])
    arrived = tables.metric_docs(spark, folder).select("id", "created_on").toPandas().groupby("id")["created_on"].min()
    labels = labels[labels["reading_id"].isin(arrived.index)]
    labels["created_on"] = labels["reading_id"].map(arrived)
    last = labels.groupby("reading_id")["failed"].last()
    found = scoring.backtest_failure_model(spark, folder).toPandas()
    assert sorted(found["reading_id"]) == sorted(last.index)
    for r in found.itertuples():
        assert r.hour == arrived[r.reading_id].floor("h") and r.failed == last[r.reading_id]
    for hour, rows in found.groupby("hour"):
        known = labels[(labels["created_on"] < hour) & (labels["labeled_at"] < hour)].groupby("reading_id")["failed"].last()
        assert set(rows["trained_on"]) == {len(known)}
        assert rows["p_failure"].notna().all() if known.nunique() == 2 else rows["p_failure"].isna().all()


def test_corrected_and_tied_verdicts(spark):
    rows = [("a", dt.datetime(2024, 1, 1, 1), 1), ("a", dt.datetime(2024, 1, 1, 3), 0), ("b", dt.datetime(2024, 1, 1, 2), 1), ("b", dt.datetime(2024, 1, 1, 2), 0)]
    periods = S.verdict_periods(spark.createDataFrame(rows, "reading_id string, labeled_at timestamp, failed int")).collect()
    assert {(r["reading_id"], r["failed"]) for r in periods if not r["replaced"]} == {("a", 0), ("b", 1)}
    assert {r["replaced_at"] for r in periods if r["reading_id"] == "a"} == {dt.datetime(2024, 1, 1, 3), None}


def test_hourly_warnings(spark):
    hour = dt.datetime(2024, 1, 1, 1)
    rows = [(hour, 1, 0.9), (hour, 1, 0.7), (hour, 1, None), (hour, 0, 0.8), (hour, 0, 0.1)]
    found = S.hourly_warnings(spark.createDataFrame(rows, "hour timestamp, failed int, p_failure double")).collect()
    assert [tuple(r) for r in found] == [(hour, 1, 2, 1)]
