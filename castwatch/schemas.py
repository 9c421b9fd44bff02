"""Table schemas, sensor names and defaults shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 sensor fields of a reading document, in source order. The spellings
# (``solube``, ``temprature``, ``gaz``) are how the documents name the fields and are kept.
SENSORS = [
    "cast_bar_temperature",
    "solube_oil_temperature",
    "casting_water_temprature",
    "flue_gaz_temperature",
    "iron_fe",
    "mill_rpm",
    "cathode_voltage",
    "casting_rate",
    "silicon_si",
    "ambient_temperature",
    "lube_oil_temperature",
    "cast_wheel_speed",
]

# The current-readings view renames exactly one sensor.
VIEW_RENAMES = {"flue_gaz_temperature": "flue_gas_temperature"}

# Sensor column names as the view and the failure model see them.
VIEW_SENSORS = [VIEW_RENAMES.get(s, s) for s in SENSORS]

# Map-layer constants: confidence threshold, marker size, layer names, styles.
CONFIDENCE_THRESHOLD = 0.8
MARKER_SIZE = "C9"
HEAT_LAYER = "heat"
MARKER_LAYER = "1"

# Recency defaults: readings arrive every 10 seconds and the view keeps the
# last 10 seconds.
DEFAULT_HORIZON = "10 seconds"

# Layout defaults: one-minute time ranges; every row before this instant shares
# one range just below it.
DEFAULT_BUCKET_SECONDS = 60
PARTITION_FLOOR = "2021-09-01 00:00:00"

# Typed device table limits.
MAX_ID_LENGTH = 50
MAX_TEXT_LENGTH = 100

DEVICE_DOCS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_on", T.TimestampType()),
        T.StructField("json_document", T.StringType()),
    ]
)

DEVICE_EXPORT = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

METRIC_DOCS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_on", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("json_document", T.StringType()),
    ]
)

FAILURE_LABELS = T.StructType(
    [
        T.StructField("reading_id", T.StringType()),
        T.StructField("id_machine", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
        T.StructField("failed", T.IntegerType()),
    ]
)

LOAD_STATS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("docsPerSecond", T.DoubleType()),
        T.StructField("megaBytesPerSecond", T.DoubleType()),
    ]
)

TABLES = {
    "device_docs": DEVICE_DOCS,
    "device_export": DEVICE_EXPORT,
    "metric_docs": METRIC_DOCS,
    "failure_labels": FAILURE_LABELS,
    "load_stats": LOAD_STATS,
}

# The stored metrics collection: one row per document id (first arrival), with the machine id and the
# sensors lifted out of the document and a time-range column.
COLLECTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("created_on", T.TimestampType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("id_machine", T.StringType()),
        T.StructField("time_bucket", T.LongType()),
        T.StructField("json_document", T.StringType()),
    ]
    + [T.StructField(name, T.DoubleType()) for name in SENSORS]
)
