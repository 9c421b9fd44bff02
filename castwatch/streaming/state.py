"""Per-micro-batch outputs that make ``foreachBatch`` sinks exactly-once.

Each micro-batch writes its output to a folder named after its batch id. When
a query restarts from its checkpoint, Spark replays the last uncommitted batch
with the same id and data, and the replay overwrites that folder instead of
adding to it. State that a batch reads is everything committed before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castwatch.sources.storage import list_dirs, path_exists


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id:020d}"


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in list_dirs(spark, table):
        if name.startswith("batch=") and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) the output of one micro-batch."""
    df.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    df.write.mode("overwrite").parquet(batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Union of committed batch outputs (those with id below ``before`` if given), with ``batch``."""
    ids = [b for b in committed_batches(spark, table) if before is None or b < before]
    if not ids:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch", T.LongType())]))
    paths = [batch_folder(table, b) for b in ids]
    return (
        spark.read.schema(schema).option("basePath", table).parquet(*paths)
        .withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)", 1).cast("long"))
    )


def newest_committed(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Id of the newest committed batch below ``before``: one listing, then newest-first checks."""
    ids = sorted(
        (int(n.split("=", 1)[1]) for n in list_dirs(spark, table) if n.startswith("batch=")),
        reverse=True,
    )
    for b in ids:
        if (before is None or b < before) and path_exists(spark, f"{batch_folder(table, b)}/_SUCCESS"):
            return b
    return None


def latest_batch(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """The output of the newest committed batch (below ``before``), or None."""
    b = newest_committed(spark, table, before)
    if b is None:
        return None
    return spark.read.schema(schema).parquet(batch_folder(table, b))
