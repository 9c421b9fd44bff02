"""Near-duplicate documents by SimHash fingerprints, found with a covering code.

A fingerprint has 64 bits. Its first 46 bits are read as two words of the binary Golay code [23, 12],
a perfect code: every 23-bit word lies within 3 bits of exactly one code word. The pairs of code words
are the anchors. A fingerprint is at home at its nearest anchor and is copied to every anchor within
the covering radius plus the distance threshold. Two fingerprints within the threshold therefore meet
at the home of either, and only fingerprints that meet are compared.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from castwatch.llm.common import ADDRESS, addressed, stored, words
from castwatch.llm.graph import connected_components

BLOCK_BITS = 23
RADIUS = 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles; a bit is set if more than half of the shingles' hashes have it.

    Repeated shingles count each time. A text with fewer words is one shingle; a text without words, and
    null, have fingerprint 0.
    """
    w = words(text)
    if not w:
        return 0
    n = max(1, len(w) - shingle + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        part = w[at : min(at + SHINGLES_AT_ONCE, n) + shingle - 1]
        grams = zip(*(part[k:] for k in range(shingle))) if len(part) >= shingle else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(g), 42) for g in grams])
        counts += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


@F.pandas_udf(LongType())
def _fingerprints(texts: pd.Series, shingles: pd.Series) -> pd.Series:
    found = np.fromiter((fingerprint(t, k) for t, k in zip(texts, shingles)), np.uint64, len(texts))
    return pd.Series(found.view(np.int64))


def _syndromes(words23: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words, as polynomials, by the generator; words of one coset share it."""
    rest = words23.copy()
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@lru_cache
def _offsets(threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome: the offsets to all code words within radius plus threshold, nearest first, and
    by how much each lies beyond the radius. Unused places lie beyond the threshold."""
    found: list[list[tuple[int, int]]] = [[] for _ in range(1 << 11)]
    for weight in range(RADIUS + threshold + 1):
        errors = np.array([sum(1 << b for b in bits) for bits in combinations(range(BLOCK_BITS), weight)], np.int64)
        for error, syndrome in zip(errors.tolist(), _syndromes(errors).tolist()):
            found[syndrome].append((error, max(0, weight - RADIUS)))
    width = max(map(len, found))
    padded = np.array([f + [(0, threshold + 1)] * (width - len(f)) for f in found], np.int64)
    return padded[:, :, 0], padded[:, :, 1]


def anchors(fingerprints: np.ndarray, threshold: int) -> list[np.ndarray]:
    """All anchors of each fingerprint, its home first."""
    offsets, beyond = _offsets(threshold)
    mask = (1 << BLOCK_BITS) - 1
    first, second = fingerprints & mask, fingerprints >> BLOCK_BITS & mask
    s1, s2 = _syndromes(first), _syndromes(second)
    out = []
    for at in range(0, len(fingerprints), 1000):
        part = slice(at, at + 1000)
        near1, near2 = first[part, None] ^ offsets[s1[part]], second[part, None] ^ offsets[s2[part]]
        keys = near1[:, :, None] | near2[:, None, :] << BLOCK_BITS
        within = beyond[s1[part]][:, :, None] + beyond[s2[part]][:, None, :] <= threshold
        out += [k[m] for k, m in zip(keys, within)]
    return out


def links(prints: DataFrame, threshold: int) -> DataFrame:
    """Pairs of different fingerprints (column ``print``, distinct) that differ in at most ``threshold`` bits."""

    @F.pandas_udf("array<long>")
    def near(values: pd.Series) -> pd.Series:
        return pd.Series(anchors(values.to_numpy(np.int64), threshold))

    @F.pandas_udf("long")
    def home(values: pd.Series) -> pd.Series:
        return pd.Series([a[0] for a in anchors(values.to_numpy(np.int64), 0)])

    at_home = prints.select(home("print").alias("anchor"), F.col("print").alias("a"))
    copied = prints.select(F.explode(near("print")).alias("anchor"), F.col("print").alias("b"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= threshold)
    return copied.join(at_home, "anchor").filter(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, threshold: int = 2,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns one row per row of ``docs``: ``key``, ``print`` (the fingerprint as a signed long),
    ``component`` (the smallest key in the group, null only if all keys in it are null) and the columns
    named in ``carry``. Equal fingerprints are merged before any comparison, so large
    groups of copies cost one row. Documents without words have fingerprint 0 and are linked like others.
    An empty table gives no rows.
    """
    each = stored(
        docs.select(F.col(key).alias("key"), _fingerprints(text, F.lit(shingle)).alias("print"), *carry),
        "prints",
    )
    prints = each.groupBy("print").agg(F.min("key").alias("first"))
    roots = connected_components(links(prints.select("print"), threshold)).withColumnRenamed("node", "print")
    rooted = stored(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")), "rooted")
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("print", "component")
    return each.join(groups, "print").select(F.col("key").alias(key), "print", "component", *carry)


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, threshold: int = 2) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest key (null last).

    ``docs`` must be a table read from files, as rows are matched by their place there; so repeated keys and
    equal rows also leave exactly one row. All columns are kept.
    """
    found = near_duplicates(addressed(docs), key, text, shingle, threshold, ADDRESS)
    group = F.coalesce(F.col("component").cast("string"), F.concat(F.lit("print "), "print"))
    order = F.struct(F.col(key).isNull(), F.col(key), *ADDRESS)
    kept = found.groupBy(group.alias("group")).agg(F.min_by(F.struct(*ADDRESS), order).alias("kept")).select("kept.*")
    return addressed(docs).join(kept, [*ADDRESS], "left_semi").drop(*ADDRESS)
