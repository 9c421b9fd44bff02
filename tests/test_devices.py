"""Typed device table: constraint report, atomic replace, lookups on read and on write."""

import pytest

from castwatch.operators import devices as D

from .fixtures import device, device_docs


def _clean(spark):
    return device_docs(spark, [device(f"{i:024x}", f"M{i}", lon=i, lat=-i, state=f"S{i % 2}") for i in range(1, 6)])


def test_lookup_on_read_fails_on_a_machine_with_two_documents(spark):
    docs = device_docs(spark, [device("1" * 24, "M1"), device("2" * 24, "M1", lon=5.0), device("3" * 24, "M2")])
    ok = spark.createDataFrame([("M2", 1.0)], "id_machine string, x double")
    assert D.lookup_on_read(ok, D.device_points(docs)).count() == 1
    bad = spark.createDataFrame([("M1", 1.0)], "id_machine string, x double")
    with pytest.raises(Exception, match="more than one device document"):
        D.lookup_on_read(bad, D.device_points(docs)).collect()


def test_latest_registration_wins_for_streams(spark):
    import datetime as dt

    docs = device_docs(spark, [device("1" * 24, "M1", lon=1.0, created=dt.datetime(2024, 1, 1)),
                               device("2" * 24, "M1", lon=5.0, created=dt.datetime(2024, 1, 2))])
    assert D.latest_registration_points(docs).collect()[0]["lon"] == 5.0
