"""JSON-lines dumps of the device collection: import and export.

Import is a distributed read of a dump: each non-blank line must be one JSON
object without repeated keys; it is keyed by its ``_id`` (plain or wrapped as
``{"$oid": ...}``). Identical lines count once; when different lines share an
id the earliest line wins and the others are rejected. Lines without a usable
``_id`` get a stable id hashed from the line, so a rerun adds nothing.
Export writes each document as compact JSON text, one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.functions import json as J
from castwatch.sources.storage import path_exists


def parse_dump(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dump lines ``(line_no, line)`` into accepted documents and rejects.

    Returns ``(accepted, rejected)``: accepted has ``id``, ``line_no`` and
    ``json_document``; rejected has ``line_no``, ``reason`` and ``line``.
    """
    parsed = F.col(J.PARSED)
    nonblank = lines.filter(F.trim(F.regexp_replace("line", r"\s", " ")) != "")
    rows = J.with_parsed(nonblank, doc="line").select(
        "line_no", "line",
        J.is_object("line", parsed).alias("_obj"),
        J.object_id(parsed).alias("_oid"),
    )
    invalid = rows.filter(~F.col("_obj")).select(
        "line_no", F.lit("not_one_json_object").alias("reason"), "line"
    )
    # Identical lines count once: the earliest copy stands for all of them.
    distinct = (
        rows.filter("_obj")
        .groupBy("line")
        .agg(F.min("line_no").alias("line_no"), F.first("_oid").alias("_oid"))
        .withColumn("id", F.coalesce("_oid", F.substring(F.sha2("line", 256), 1, 24)))
    )
    # Join back on (id, line_no): the rows of one busy id spread over tasks.
    winners = distinct.groupBy("id").agg(F.min("line_no").alias("line_no")).withColumn("_win", F.lit(True))
    ranked = distinct.join(winners, ["id", "line_no"], "left")
    accepted = ranked.filter(F.col("_win").isNotNull()).select(
        "id", "line_no", F.col("line").alias("json_document")
    )
    duplicate = ranked.filter(F.col("_win").isNull()).select(
        "line_no", F.lit("duplicate_id").alias("reason"), "line"
    )
    # The copies of an identical line beyond the first are neither loaded nor rejected.
    return accepted, invalid.unionByName(duplicate)


def import_documents(spark: SparkSession, lines: DataFrame, collection_path: str, rejects_path: str,
                     created_on=None) -> tuple[DataFrame, DataFrame]:
    """Load a dump into the collection at ``collection_path``; rejects go to ``rejects_path``.

    Ids already in the collection are not loaded again; a line that brings another
    document for a stored id is rejected. Rejected lines already recorded with
    their number are not recorded again, so a rerun adds no rows.
    Returns the collection and the rejects as stored.
    """
    accepted, rejected = parse_dump(lines)
    stamp = F.current_timestamp() if created_on is None else F.lit(created_on).cast("timestamp")
    if path_exists(spark, collection_path):
        stored = spark.read.parquet(collection_path).select("id", F.col("json_document").alias("_stored"))
        changed = accepted.join(stored, "id").filter(F.col("json_document") != F.col("_stored"))
        rejected = rejected.unionByName(changed.select("line_no", F.lit("stored_id").alias("reason"), F.col("json_document").alias("line")))
        accepted = accepted.join(stored, "id", "left_anti")
    if path_exists(spark, rejects_path):
        rejected = rejected.join(spark.read.parquet(rejects_path).select("line_no", "line"), ["line_no", "line"], "left_anti")
    # Rejects first: they are found by comparing with the collection as it was.
    rejected.write.mode("append").parquet(rejects_path)
    accepted.select("id", "json_document", stamp.alias("created_on")).write.mode("append").parquet(collection_path)
    return spark.read.parquet(collection_path), spark.read.parquet(rejects_path)


def export_lines(devices: DataFrame) -> DataFrame:
    """Each document as one compact JSON line; text that is not JSON is kept as is."""
    text = F.coalesce(F.to_json(J.parse("json_document")), F.col("json_document"))
    return devices.select(text.alias("line"))


def export_documents(spark: SparkSession, devices: DataFrame, path: str) -> DataFrame:
    """Write the collection as JSON-lines text files under ``path``; return the written lines."""
    export_lines(devices).write.mode("error").text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))
