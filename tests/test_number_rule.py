"""The numeric field rule against a plain-Python statement of it, on generated values."""

import json
import math
import random
import re

from pyspark.sql import functions as F

from castwatch.functions import json as J

DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def expected(value, present=True):
    if not present or value is None:
        return None
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        return float(value) if DECIMAL.fullmatch(value) else None
    return None


def generated_values(n=400, seed=7):
    rng = random.Random(seed)
    texts = ["", " ", "x", "n/a", "ERR", "NaN", "Infinity", "-inf", "1e3", "+2.5", "-.5", "5.", " 7 ", "1,5",
             "0x10", "1e", "--1", "true", "null", "151.3", "007", "1_000"]
    out = []
    for _ in range(n):
        kind = rng.randrange(7)
        if kind == 0:
            out.append(rng.uniform(-1e6, 1e6))
        elif kind == 1:
            out.append(rng.randrange(-10**12, 10**12))
        elif kind == 2:
            out.append(rng.choice([True, False, None]))
        elif kind == 3:
            out.append(rng.choice(texts))
        elif kind == 4:
            out.append(f"{rng.uniform(-1000, 1000):.{rng.randrange(0, 6)}f}")
        elif kind == 5:
            out.append(rng.choice([[1, 2], {"v": 1}, [], {}]))
        else:
            out.append("absent")
    return out


def test_number_rule_matches_python(spark):
    values = generated_values()
    docs = []
    for i, v in enumerate(values):
        # Made-up documents exercising every value form the rule distinguishes.
        doc = {"i": i} if v == "absent" else {"i": i, "v": v}
        docs.append((i, json.dumps(doc)))
    df = spark.createDataFrame(docs, "i int, doc string")
    got = {r["i"]: r["n"] for r in J.with_parsed(df, doc="doc").select(
        "i", J.number_at(F.col(J.PARSED), "$.v").alias("n")).collect()}
    for i, v in enumerate(values):
        want = expected(v, present=(v != "absent"))
        if want is None:
            assert got[i] is None, (v, got[i])
        else:
            assert got[i] is not None and math.isclose(got[i], want, rel_tol=1e-12), (v, got[i])


def expected_point(geometry):
    if not isinstance(geometry, dict) or geometry.get("type") != "Point":
        return None
    coords = geometry.get("coordinates")
    if not isinstance(coords, list) or len(coords) != 2:
        return None
    lon, lat = (expected(c) if not isinstance(c, bool) else None for c in coords)
    if lon is None or lat is None:
        return None
    return lon, lat


def test_point_rule_matches_python(spark):
    rng = random.Random(11)
    shapes = []
    for _ in range(300):
        kind = rng.randrange(6)
        lon, lat = rng.uniform(-180, 180), rng.uniform(-90, 90)
        if kind == 0:
            shapes.append({"type": "Point", "coordinates": [lon, lat]})
        elif kind == 1:
            shapes.append({"type": "Point", "coordinates": [str(round(lon, 4)), f"{lat:.3f}"]})
        elif kind == 2:
            shapes.append({"type": "Point", "coordinates": [lon, lat, rng.uniform(0, 50)]})
        elif kind == 3:
            shapes.append({"type": "Polygon", "coordinates": [[[lon, lat], [lon + 1, lat], [lon, lat]]]})
        elif kind == 4:
            shapes.append({"type": "Point", "coordinates": [rng.choice(["x", None, "", True]), lat]})
        else:
            shapes.append(rng.choice([None, "Point", {"type": "point", "coordinates": [lon, lat]}, {}]))
    # Made-up device documents with every geometry shape the rule distinguishes.
    docs = [(i, json.dumps({"geometry": g})) for i, g in enumerate(shapes)]
    df = spark.createDataFrame(docs, "i int, doc string")
    point = J.point_at(F.col(J.PARSED))
    got = {r["i"]: r for r in J.with_parsed(df, doc="doc").select(
        "i", point["lon"].alias("lon"), point["lat"].alias("lat")).collect()}
    for i, g in enumerate(shapes):
        want = expected_point(g)
        if want is None:
            assert got[i]["lon"] is None and got[i]["lat"] is None, (g, got[i])
        else:
            assert math.isclose(got[i]["lon"], want[0]) and math.isclose(got[i]["lat"], want[1]), (g, got[i])


def test_text_and_id_rules_match_python(spark):
    rng = random.Random(5)
    pool = ["M00000007", " M00000007", "m00000007", "Île-Marant", "", "  ", "null", "5", 5, 5.5, True, None,
            {"$oid": "abc"}, {"$oid": 7}, ["x"], {}]
    values = [rng.choice(pool) for _ in range(300)]
    # Made-up documents whose machine id and _id take every form the rules distinguish.
    docs = [(i, json.dumps({"id_machine": v, "_id": v})) for i, v in enumerate(values)]
    df = spark.createDataFrame(docs, "i int, doc string")
    p = F.col(J.PARSED)
    got = {r["i"]: r for r in J.with_parsed(df, doc="doc").select(
        "i", J.text_at(p, "$.id_machine").alias("t"), J.object_id(p).alias("o")).collect()}
    for i, v in enumerate(values):
        text = v if isinstance(v, str) else None
        oid = v["$oid"] if isinstance(v, dict) and isinstance(v.get("$oid"), str) else text
        assert got[i]["t"] == text and got[i]["o"] == oid, (v, got[i])


def test_instant_rule_matches_python(spark):
    import datetime as dt

    rng = random.Random(3)
    values = []
    for _ in range(200):
        t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=rng.uniform(0, 86400))
        kind = rng.randrange(6)
        if kind == 0:
            values.append(t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z")
        elif kind == 1:
            off = dt.timezone(dt.timedelta(hours=rng.choice([-5, 1, 2])))
            values.append(t.astimezone(off).isoformat())
        elif kind == 2:
            values.append({"$date": t.strftime("%Y-%m-%dT%H:%M:%SZ")})
        elif kind == 3:
            values.append(t.strftime("%Y-%m-%d %H:%M:%S"))  # no 'T' and no zone: not an instant
        elif kind == 4:
            values.append(rng.choice([None, "", "yesterday", 1772409599, {"$date": 5}]))
        else:
            values.append(t.strftime("%Y-%m-%dT%H:%M:%S"))  # no zone: not an instant
    # Made-up reading documents with sample times in every form the rule distinguishes.
    docs = [(i, json.dumps({"sampleperiod": v})) for i, v in enumerate(values)]
    df = spark.createDataFrame(docs, "i int, doc string")
    got = {r["i"]: r["t"] for r in J.with_parsed(df, doc="doc").select(
        "i", F.unix_micros(J.instant_at(F.col(J.PARSED), "$.sampleperiod")).alias("t")).collect()}
    for i, v in enumerate(values):
        text = v["$date"] if isinstance(v, dict) else v
        want = None
        if isinstance(text, str) and "T" in text and (text.endswith("Z") or text[-6] in "+-"):
            parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
            want = round(parsed.timestamp() * 1_000_000)
        assert got[i] == want, (v, got[i])
