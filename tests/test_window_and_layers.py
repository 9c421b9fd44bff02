"""Recent window, ties and map-layer rules on a hand-built set of readings."""

import datetime as dt

from pyspark.sql import functions as F
from castwatch.operators import telemetry as T
from castwatch.sources.collection import first_arrivals, to_collection_rows

from .fixtures import at, metric_docs, reading

AS_OF = dt.datetime(2024, 1, 1, 0, 1, 5)

# (id, machine, arrival, failure probability p given by a stand-in model)
CASES = [
    ("a1", "A", at(0, 56), 0.10),
    ("a2", "A", at(1, 4), 0.90),
    ("b1", "B", at(0, 55), 0.80),
    ("c1", "C", at(0, 54, 999999), 0.99),
    ("d1", "D", at(1, 0), 0.05),
    ("d2", "D", at(1, 0), 0.75),
    ("e1", "E", at(1, 6), 0.50),
    ("f1", "F", at(1, 1), 0.8125),
    ("z1", "Z", at(1, 2), 1.00),
    ("n1", None, at(1, 3), 0.99),
]
LOCATED = {"A", "B", "C", "D", "E", "F"}


def _collection(spark):
    rows = [(i, t, 1, reading(i, m)) for i, m, t, _ in CASES]
    return to_collection_rows(first_arrivals(metric_docs(spark, rows)))


def _scored(spark):
    current = T.current_readings(_collection(spark), AS_OF, "10 seconds")
    p = spark.createDataFrame([(i, pr) for i, _, _, pr in CASES], "id string, p double")
    located = spark.createDataFrame([(m, 1.0, 2.0) for m in sorted(LOCATED)], "id_machine string, lon double, lat double")
    rows = current.join(p, "id").join(located, "id_machine", "left")
    return rows.select(
        F.col("id_machine").alias("id"), "lon", "lat",
        F.when(F.col("p") > 0.5, 1).otherwise(0).alias("prediction"),
        F.greatest("p", 1 - F.col("p")).alias("prediction_probability"),
    )


def test_window_keeps_latest_ties_and_drops_null_machines(spark):
    current = T.current_readings(_collection(spark), AS_OF, "10 seconds")
    ids = sorted(r["id"] for r in current.collect())
    assert ids == ["a2", "b1", "d1", "d2", "e1", "f1", "z1"]


def test_redelivered_document_is_not_recent(spark):
    # The same document arrives before the window and again inside it.
    rows = [("r1", at(0, 30), 1, reading("r1", "R")), ("r1", at(1, 4), 2, reading("r1", "R")),
            ("r2", at(1, 0), 2, reading("r2", "S")), ("r2", at(1, 0), 2, reading("r2", "S"))]
    raw = metric_docs(spark, rows)
    got = T.recent(first_arrivals(raw), AS_OF, "10 seconds").collect()
    assert sorted((r["id"], r["created_on"]) for r in got) == [("r2", at(1, 0))]
