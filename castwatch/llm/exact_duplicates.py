"""Exact duplicates by progressive refinement: equal length, then equal beginning, then equal text.

Each pass hashes more of a text, but only for groups that still hold several rows. Such groups go to the
next pass as a bitmap of fixed size, so no text is shuffled and the broadcast doesn't grow with the table.
Two groups may share a bit; that costs a needless hash and changes no result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwatch.llm.common import stored

BITS = 1 << 27  # 16 MB
BEGINNING = 256


def normalised(text: str | Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Text of single-byte characters holds no other letters that lower() would change, and lower() is faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _repeated(rows: DataFrame, group: Column) -> DataFrame:
    """A bitmap of the groups (64-bit hashes) that hold more than one row."""
    groups = rows.groupBy(group.alias("group")).count().filter("count > 1").select((F.pmod("group", F.lit(BITS)) + 1).alias("bit"))
    return groups.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))


def _marked(rows: DataFrame, bitmap: DataFrame, group: Column, name: str) -> DataFrame:
    """``rows`` with column ``name``: whether the row's group may hold more than one row."""
    rows = rows.withColumn("__bit", F.pmod(group, F.lit(BITS)) + 1)
    joined = rows.join(F.broadcast(bitmap), F.bitmap_bucket_number("__bit") == F.col("bucket"), "left")
    at = F.bitmap_bit_position("__bit")
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    return joined.select(*[c for c in rows.columns if c != "__bit"], F.coalesce(found, F.lit(False)).alias(name))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Group rows whose texts are equal apart from the case of A-Z.

    Returns one row per row of ``docs``: ``key``, the columns named in ``carry``, ``keep`` (the key of the group's
    row that stays: the largest, null only if all keys are null), ``group_size`` and ``kept``. Of rows with the same
    text and key exactly one is kept. Null and empty texts are equal. Texts of any length are compared whole, by
    SHA-256. An empty table gives no rows. Other columns of ``docs`` may have any names.
    """
    whole, length = normalised("__text"), F.octet_length(F.coalesce("__text", F.lit("")))
    by_length, by_start = F.xxhash64(length), F.xxhash64(length, F.left(whole, F.lit(BEGINNING)))
    rows = docs.select(F.col(key).alias("__key"), F.col(text).alias("__text"), *[F.col(c).alias(f"__carried_{c}") for c in carry])
    texts = rows.select("__text")
    same_length = _marked(texts, _repeated(texts, by_length), by_length, "__same").filter("__same")
    marked = _marked(rows, _repeated(same_length, by_start), by_start, "__same")
    each = stored(
        marked.select(
            "__key", *[f"__carried_{c}" for c in carry], F.monotonically_increasing_id().alias("__row"),
            by_start.alias("__start"), F.when(F.col("__same"), F.unhex(F.sha2(whole, 256))).alias("__whole"),
        ),
        "text-hashes",
    )
    groups = each.filter("__whole is not null").groupBy("__start", "__whole").agg(
        F.count("*").alias("__size"), F.max(F.struct("__key", "__row")).alias("__stays")
    ).filter("__size > 1")
    # At most a thousand groups hold a thousandth of all rows each. These are broadcast, as one task can't take their rows.
    large = F.col("__size") * 1000 >= each.count()
    hot = groups.filter(large).select("__start", "__whole", F.struct("__size", "__stays").alias("__hot"))
    rest = groups.filter(~large).select("__start", "__whole", F.struct("__size", "__stays").alias("__rest"))
    # Rows that need no partner any more, and those without a whole hash, are spread by their own number or beginning.
    found = each.join(F.broadcast(hot), ["__start", "__whole"], "left").withColumn("__start", F.when(F.col("__hot").isNull(), F.col("__start")).otherwise(F.col("__row")))
    joined = found.join(rest, ["__start", "__whole"], "left").withColumn("__group", F.coalesce("__hot", "__rest")).select("*", "__group.*")
    alone = F.col("__size").isNull()
    return joined.select(
        F.col("__key").alias(key), *[F.col(f"__carried_{c}").alias(c) for c in carry],
        F.when(alone, F.col("__key")).otherwise(F.col("__stays.__key")).alias("keep"),
        F.coalesce("__size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("__stays.__row") == F.col("__row"))).alias("kept"),
    )
