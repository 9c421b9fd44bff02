"""Small hand-built tables for edge cases (all values are made up for the tests)."""

import datetime as dt
import json

from castwatch.schemas import DEVICE_DOCS, METRIC_DOCS, SENSORS


def reading(doc_id, machine, sensors=None, extra=None):
    doc = {"_id": doc_id, "sampleperiod": "2024-01-01T00:00:00Z"}
    if machine is not None:
        doc["id_machine"] = machine
    for i, s in enumerate(SENSORS):
        doc[s] = float(100 + i)
    doc.update(sensors or {})
    doc.update(extra or {})
    return json.dumps(doc)


def metric_docs(spark, rows):
    """rows: (id, created_on, load_id, json_document)."""
    return spark.createDataFrame(rows, METRIC_DOCS)


def device(doc_id, machine, lon=1.0, lat=2.0, state="S", country="C", city="X", created=None):
    doc = {"_id": {"$oid": doc_id}, "id_machine": machine, "country": country, "state": state, "city": city,
           "geometry": {"type": "Point", "coordinates": [lon, lat]}}
    return (doc_id, created or dt.datetime(2024, 1, 1), json.dumps(doc))


def device_docs(spark, rows):
    return spark.createDataFrame(rows, DEVICE_DOCS)


def at(minute, second, micro=0):
    return dt.datetime(2024, 1, 1, 0, minute, second, micro)
