"""Shards that all hold the same mixture of sources, by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. A row's fractional rank, its rank over its
source's rows, spreads every source evenly over 0 to 1; sorting all rows by it interleaves the sources in
proportion, and equal cuts of that order are shards with the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 12


def _ranked(rows: DataFrame, group: list[str], slice_: Column, order: list[str]) -> DataFrame:
    """Add ``rank`` (from 0, by ``order``) and ``total`` within each group.

    ``slice_`` cuts a group into ordered pieces. Rows are ranked in their piece and shifted by the sizes
    of the pieces before it, so no task ever holds a whole group.
    """
    rows = rows.withColumn("slice", slice_)
    sizes = rows.groupBy(*group, "slice").agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select(*group, "slice", (F.sum("n").over(before) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total"))
    place = F.row_number().over(Window.partitionBy(*group, "slice").orderBy(*order))
    return rows.join(sizes, [*group, "slice"]).withColumn("rank", place - 1 + F.col("before")).drop("slice", "before")


def interleave(docs: DataFrame, shards: int, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 11) -> DataFrame:
    """Give each row a shard from 0 to ``shards - 1`` and a slot, gapless from 0, in it.

    Returns one row per row of ``docs``: ``key``, ``source``, ``size`` (bytes of the text plus 16),
    ``text_crc32``, ``shard``, ``slot``. Shards' row counts differ by one at most, and so, nearly, do their
    counts of each source. A null source is a source of its own; a null text is an empty one; repeated keys
    are ordered by size and text. The texts themselves aren't moved.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key).alias("key"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("group"),
        F.col(source).alias("source"),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content).alias("crc"),
    ).withColumn("shuffled", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "crc"), 1))
    ranked = _ranked(rows, ["group"], F.shiftright("shuffled", 63 - SLICE_BITS), ["shuffled", "key", "crc", "size"])
    ranked = ranked.withColumn("fraction", (F.col("rank") + 0.5) / F.col("total")).drop("rank", "total").withColumn("all", F.lit(0))
    placed = _ranked(ranked, ["all"], F.floor(F.col("fraction") * (1 << SLICE_BITS)), ["fraction", "shuffled", "group", "key", "crc", "size"])
    shard = F.expr(f"rank * {shards} div total")
    return placed.withColumn("shard", shard).select(
        F.col("key").alias(key),
        F.col("source").alias(source),
        "size",
        F.col("crc").alias("text_crc32"),
        F.col("shard").cast("int").alias("shard"),
        F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"),
    )
