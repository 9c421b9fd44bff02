"""Benchmark passages in training documents, found with spaced seeds.

A seed hashes seven words at fixed places of a stretch and ignores the words between them. The three seeds
are chosen so that among any 13 words with at most two substitutions one seed meets no substitution. Shorter
benchmark items have seeds of successive words: the two halves of an item of 8 to 12 words, one of which a single
substitution leaves alone, and the whole of an even shorter one. Seeds of both sides are joined by hash; then the
words around each hit are compared one by one.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwatch.llm.common import ADDRESS, WordHashes, addressed, stored

SEEDS = [(0, 1, 4, 6, 8, 9, 10), (0, 1, 3, 7, 8, 9, 10), (0, 1, 2, 3, 4, 6, 7)]
STRETCH = 13
HALVED = 8
FILTER_BITS = 24
LONGEST_PERIOD = 8


def substitutions(length: int) -> int:
    """How many words may differ in a stretch of 13 words, or in the whole item, if shorter."""
    return 2 if length >= STRETCH else 1 if length >= HALVED else 0


def short_seeds(length: int) -> list[tuple[int, tuple[int, ...]]]:
    """The places in an item of fewer than 13 words that have a seed, and these seeds: successive words."""
    if length < HALVED:
        return [(0, tuple(range(length)))]
    return [(0, tuple(range(length // 2))), (length // 2, tuple(range(length - length // 2)))]


def seed_hashes(hashes: np.ndarray, seeds: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all seeds at all places of a text's word hashes, and the places.

    In text that repeats a few words over and over, only the first and last places of the repetition count; those
    between would find no other words.
    """
    values, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for seed in seeds:
        n = len(hashes) - seed[-1]
        if n > 0:
            total = np.full(n, crc32(bytes(seed)), np.uint64)
            for offset in seed:
                total = (total ^ hashes[offset : offset + n]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
            inside = np.zeros(n, bool)
            for period in range(1, min(LONGEST_PERIOD, (n - 1) // 2) + 1):
                same = total[period:] == total[:-period]
                if same.any():
                    inside[period:-period] |= same[period:] & same[:-period]
            values.append(total[~inside])
            places.append(np.flatnonzero(~inside))
    return np.concatenate(values), np.concatenate(places)


def _filter_places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that a seed hash sets."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return (values & mask).astype(np.int64), (values >> np.uint64(FILTER_BITS) & mask).astype(np.int64)


def longest_overlap(document: np.ndarray, item: np.ndarray, shift: int) -> int:
    """How many words of ``item``, laid over ``document`` at ``shift``, lie in stretches of 13 words (or the
    whole item, if shorter) with few enough substitutions."""
    a, b = max(0, -shift), min(len(item), len(document) - shift)
    width = min(STRETCH, len(item))
    if b - a < width:
        return 0
    same = item[a:b] == document[a + shift : b + shift]
    total = np.concatenate([[0], np.cumsum(same)])
    good = total[width:] - total[:-width] >= width - substitutions(width)
    covered = np.zeros(b - a + 1, np.int64)
    starts = np.flatnonzero(good)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    return int((np.cumsum(covered) > 0).sum())


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Documents that hold 13 or more successive words of a benchmark item with at most two substituted.

    Returns one row for each row of ``docs`` and item: ``key``, ``item``, ``at_word`` (the place in the document where
    the item would begin, from 0), ``n_words`` (the item's words found there) and the columns named in ``carry``. Case
    of A-Z doesn't matter. Items of 8 to 12 words must be found whole with at most one substitution, shorter ones
    without any. Null and empty texts match nothing. Texts of any length are searched whole, items of any length too.
    """
    hashes = WordHashes()

    def item_words(batches):
        for batch in batches:
            own = [hashes.of(t) for t in batch["text"]]
            yield pd.DataFrame({"item": batch["item"], "words": [w.tobytes() for w in own], "length": [len(w) for w in own]})

    items = benchmark.select(F.col(item).cast("long").alias("item"), F.col(item_text).alias("text")).filter("item is not null")
    whole = stored(items.mapInPandas(item_words, "item long, words binary, length int"), "benchmark-words")
    # Lengths below 13 are few, so the seeds of all documents are too.
    short = [r["length"] for r in whole.filter(F.col("length").between(1, STRETCH - 1)).select("length").distinct().collect()]
    searched = sorted({*SEEDS, *(seed for n in short for _, seed in short_seeds(n))})

    def item_seeds(batches):
        for batch in batches:
            for i, w in zip(batch["item"], batch["words"]):
                own = np.frombuffer(w, np.uint64)
                if len(own) >= STRETCH:
                    values, places = seed_hashes(own, SEEDS)
                else:
                    found = [(at, seed_hashes(own[at : at + len(seed)], [seed])[0]) for at, seed in short_seeds(len(own))] if len(own) else []
                    values = np.concatenate([np.zeros(0, np.uint64), *(v for _, v in found)])
                    places = np.array([at for at, _ in found], np.int64)
                yield pd.DataFrame({"seed": values.view(np.int64), "item": i, "item_at": places})

    seeds = stored(whole.mapInPandas(item_seeds, "seed long, item long, item_at int"), "benchmark-seeds")

    def set_bits(batches):
        for batch in batches:
            places = np.unique(np.concatenate(_filter_places(batch["seed"].to_numpy(np.int64).view(np.uint64))))
            yield pd.DataFrame({"word": places >> 5, "bits": np.int64(1) << (places & 31)})

    # Whatever the benchmark's size, the filter has 2^24 bits, so 2^19 rows at most come here.
    words_ = seeds.select("seed").mapInPandas(set_bits, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    filter_words = np.zeros(1 << FILTER_BITS - 5, np.uint32)
    filter_words[words_["word"].to_numpy(np.int64)] = words_["bits"].to_numpy(np.int64)
    margin = whole.agg(F.max("length")).first()[0] or 0

    def is_set(places: np.ndarray) -> np.ndarray:
        return (filter_words[places >> 5] >> (places & 31).astype(np.uint32) & np.uint32(1)).astype(bool)

    def document_seeds(batches):
        """Documents with seeds that pass the filter: these seeds, and the words as far around them as an item can reach."""
        for batch in batches:
            out = []
            for row, k, t, *more in zip(batch["row"], batch["key"], batch["text"], *(batch[c] for c in carry)):
                own = hashes.of(t)
                values, places = seed_hashes(own, searched)
                first, second = _filter_places(values)
                hit = np.flatnonzero(is_set(first))
                hit = hit[is_set(second[hit])]
                if len(hit):
                    start = max(0, int(places[hit].min()) - margin)
                    around = own[start : int(places[hit].max()) + STRETCH + margin]
                    out.append((row, None if pd.isna(k) else int(k), start, around.tobytes(), values[hit].view(np.int64), places[hit], *more))
            frame = pd.DataFrame(out, columns=["row", "key", "start", "around", "seeds", "places", *carry])
            yield frame.astype({"key": "Int64"})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("key"), F.col(text).alias("text"), *carry)
    kept = "".join(f", {f.name} {f.dataType.simpleString()}" for f in docs.select(*carry).schema) if carry else ""
    found = stored(rows.mapInPandas(document_seeds, f"row long, key long, start int, around binary, seeds array<long>, places array<int>{kept}"), "document-seeds")
    hits = found.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("hit")).select("row", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("place"))
    laid = hits.join(seeds.select("seed", "item", "item_at"), "seed").select("row", "item", (F.col("place") - F.col("item_at")).alias("at_word")).distinct()

    @F.pandas_udf("int")
    def overlap(around: pd.Series, start: pd.Series, item_words: pd.Series, at_word: pd.Series) -> pd.Series:
        rows_ = zip(around, start, item_words, at_word)
        return pd.Series([longest_overlap(np.frombuffer(a, np.uint64), np.frombuffer(w, np.uint64), at - s) for a, s, w, at in rows_], dtype="int32")

    compared = laid.join(whole.select("item", "words"), "item").join(found.select("row", "key", "start", "around", *carry), "row")
    best = F.struct(F.col("n_words"), -F.col("at_word"))
    overlaps = compared.withColumn("n_words", overlap("around", "start", "words", "at_word")).filter("n_words > 0")
    return overlaps.groupBy("row", "key", "item", *carry).agg(F.max(best).alias("best")).select(
        F.col("key").alias(key), F.col("item").alias(item), (-F.col("best.col2")).alias("at_word"), F.col("best.n_words").alias("n_words"), *carry
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the documents without any overlap, with all their columns.

    ``docs`` must be a table read from files, as rows are matched by their place there.
    """
    found = find_overlaps(addressed(docs), benchmark, key, text, carry=ADDRESS).select(*ADDRESS).distinct()
    return addressed(docs).join(found, [*ADDRESS], "left_anti").drop(*ADDRESS)
