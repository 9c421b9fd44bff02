"""A Katz backoff bigram model of all words, whose tables stay spread over the cluster.

Words are known by a 64-bit hash, and every word has a history of its own. Pairs of words get Good-Turing
discounted probabilities; what the discount frees goes to unseen pairs in proportion to the smoothed word
counts, through a backoff weight that makes every history's probabilities sum to one.

Counts travel and are stored as packed arrays, in rows of bounded size for each bucket of keys, and a task
takes few buckets, which keeps its memory small. A rare word's pairs lie in
the bucket of its own count and backoff weight; a frequent word's pairs are spread over all buckets, and its
count and weight are known to every task. Texts are scored where the tables are: each token's key goes to its
bucket, and only sums come back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from castwatch.llm.common import WordHashes, held_out, stored

END = np.uint64(0xEF46DB3751D8E999)  # the hash of no bytes, which no word has
SMOOTHING = 0.1
DISCOUNTED = 5
PORTION_TOKENS = 1 << 20
ROW_ENTRIES = 1 << 14  # larger rows fragment the heap of Spark's JVM
FRAME_BYTES = 1 << 22
BLOCKS = "bucket int, keys binary, counts binary"
PAIRS = "bucket int, keys binary, after binary, counts binary"


# One for each process: a task's own would outlive it in a reused worker and fill its memory.
_hashes = WordHashes()


def tokens_of(text: str | None) -> np.ndarray:
    """Hashes of a text's words and its end."""
    return np.append(_hashes.of(text), END)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)


def _rows(bucket: int, *columns: np.ndarray) -> Iterator[tuple]:
    """The entries of all columns in rows of bounded size."""
    for a in range(0, len(columns[0]), ROW_ENTRIES):
        yield int(bucket), *(c[a : a + ROW_ENTRIES].tobytes() for c in columns)


def _blocks(bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Deal the entries of all columns out to their buckets."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(starts, np.append(starts[1:], len(bucket))):
        yield from _rows(bucket[a], *(c[a:b] for c in columns))


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    """The rows in frames of a few megabytes."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += sum(len(v) for v in row if isinstance(v, bytes))
        if size >= FRAME_BYTES:
            yield pd.DataFrame(some, columns=columns)
            some, size = [], 0
    if some:
        yield pd.DataFrame(some, columns=columns)


def _by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Group rows by bucket, with so many partitions that few buckets share one."""
    return rows.repartition(2 * buckets, "bucket").groupBy("bucket")


def _joined(blocks: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(blocks), kind)


def _word_table(rows: pd.DataFrame, **values: type) -> tuple[np.ndarray, ...]:
    """A bucket's words, sorted, and the values of the given columns."""
    words = _joined(rows["keys"], np.uint64)
    order = np.argsort(words)
    return words[order], *(_joined(rows[c], kind)[order] for c, kind in values.items())


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of words."""
    mixed = before * np.uint64(0x9E3779B97F4A7C15) ^ after
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """All rows with the tokens of their texts, about a million tokens at a time, which bounds a task's memory."""
    for batch in batches:
        found, first, tokens = [], 0, 0
        for end, text in enumerate(batch["text"], 1):
            found.append(tokens_of(text))
            tokens += len(found[-1])
            if tokens >= PORTION_TOKENS or end == len(batch):
                yield batch.iloc[first:end], found
                found, first, tokens = [], end, 0


def _count_words(docs: DataFrame, buckets: int) -> DataFrame:
    """Count all tokens: a stored table of buckets."""

    def in_task(batches):
        for _, found in _portions(batches):
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield from _frames(_blocks(_bucket(keys, buckets), keys, counts.astype(np.int64)), ["bucket", "keys", "counts"])

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys, place = np.unique(_joined(rows["keys"], np.uint64), return_inverse=True)
        counts = np.bincount(place, _joined(rows["counts"], np.int64)).astype(np.int64)
        return pd.DataFrame(_rows(key[0], keys, counts), columns=["bucket", "keys", "counts"])

    return stored(_by_bucket(docs.select("text").mapInPandas(in_task, BLOCKS), buckets).applyInPandas(merged, BLOCKS), "words")


def _distinct_pairs(before: np.ndarray, after: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once with the sum of its counts, in the order of the first words."""
    keys = pair_keys(before, after)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    first, counts = order[starts], np.add.reduceat(counts[order], starts)
    by_word = np.argsort(before[first])
    return before[first][by_word], after[first][by_word], counts[by_word]


def _count_pairs(docs: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """Count all pairs of neighbouring tokens: a stored table of buckets."""

    def in_task(batches):
        for _, found in _portions(batches):
            after, before = np.concatenate(found), np.concatenate([np.roll(f, 1) for f in found])
            before, after, counts = _distinct_pairs(before, after, np.ones(len(after), np.int64))
            yield from _frames(_blocks(frequent.bucket_of_pairs(before, after, buckets), before, after, counts), ["bucket", "keys", "after", "counts"])

    def merged(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = _distinct_pairs(_joined(rows["keys"], np.uint64), _joined(rows["after"], np.uint64), _joined(rows["counts"], np.int64))
        return pd.DataFrame(_rows(key[0], *found), columns=["bucket", "keys", "after", "counts"])

    return stored(_by_bucket(docs.select("text").mapInPandas(in_task, PAIRS), buckets).applyInPandas(merged, PAIRS), "pairs")


def _summed(table: DataFrame, summary, schema: str, by: str) -> dict[int, tuple]:
    """Sum ``summary`` of each row (a frame whose first column is ``by``) over all rows."""

    def each(batches):
        for batch in batches:
            for k, c in zip(batch["keys"], batch["counts"]):
                yield summary(np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64))

    rows = table.mapInPandas(each, schema)
    sums = [F.sum(c).alias(c) for c in rows.columns if c != by]
    return {r[0]: tuple(r[1:]) for r in rows.groupBy(by).agg(*sums).collect()}


def _at_least(table: DataFrame, least: int, value: str = "counts", value_type: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """The keys (of words, or of pairs) with a count of at least ``least``, sorted, and their values. The caller bounds how many there are."""
    of_pairs = "after" in table.columns

    def chosen(batches):
        for batch in batches:
            for k, a, c, v in zip(batch["keys"], batch["after" if of_pairs else "keys"], batch["counts"], batch[value]):
                m = np.frombuffer(c, np.int64) >= least
                keys = np.frombuffer(k, np.uint64)[m]
                keys = pair_keys(keys, np.frombuffer(a, np.uint64)[m]) if of_pairs else keys
                yield pd.DataFrame({"keys": [keys.tobytes()], "found": [np.frombuffer(v, value_type)[m].tobytes()]})

    rows = table.mapInPandas(chosen, "keys binary, found binary").collect()
    keys, values = (np.frombuffer(b"".join(bytes(r[i]) for r in rows), t) for i, t in ((0, np.uint64), (1, value_type)))
    order = np.argsort(keys)
    return keys[order], values[order]


def _look_up(keys: np.ndarray, table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values of ``keys`` in a sorted table; 0 for those that it lacks."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, values[at], 0)


@dataclass
class Frequent:
    """What every task knows: the corpus' size, and the frequent words with their counts and backoff weights."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    least: int = 1
    weights: np.ndarray | None = None

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for all others."""
        return _look_up(hashes, self.hashes, self.counts)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed probabilities of words by their counts. All words together, with one that was never seen, have 1."""
        return (counts + SMOOTHING) / (self.tokens + SMOOTHING * (self.distinct + 1))

    def bucket_of_pairs(self, before: np.ndarray, after: np.ndarray, buckets: int) -> np.ndarray:
        return _bucket(np.where(self.count(before) > 0, pair_keys(before, after), before), buckets)


def discounts(seen: dict[int, int]) -> np.ndarray:
    """Good-Turing discounts of the counts 0 to 5 from how many pairs have each count up to 6.

    Where too few pairs are seen for an estimate between 0 and 1, the count loses a half of one.
    """
    n = [seen.get(r, 0) for r in range(DISCOUNTED + 2)]
    tail = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    out = [0.0]
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail) if n[r] and tail < 1 else 0.0
        out.append(d if 0 < d < 1 else 1 - 0.5 / r)
    return np.array(out)


def kept(counts: np.ndarray, discount: np.ndarray) -> np.ndarray:
    """Discounted counts."""
    return counts * np.where(counts <= DISCOUNTED, discount[np.minimum(counts, DISCOUNTED)], 1.0)


def _weigh_histories(pairs: DataFrame, words: DataFrame, frequent: Frequent, discount: np.ndarray, buckets: int) -> DataFrame:
    """The table of word counts with each word's backoff weight, as a logarithm.

    Each history counts one more than it was seen, so that some probability is always left for unseen pairs.
    """
    schema, columns = "kind string, bucket int, keys binary, counts binary, more binary", ["kind", "bucket", "keys", "counts", "more"]

    def sums(before, own, lower):
        """For each history, what its seen pairs keep and what the word counts alone would give them."""
        words_, place = np.unique(before, return_inverse=True)
        return [("sums", *b) for b in _blocks(_bucket(words_, buckets), words_, np.bincount(place, own), np.bincount(place, lower))]

    def send(batches):
        for batch in batches:
            # Pairs are taken together, about half a million at a time, so that the sums of a history are few.
            for a in range(0, len(batch), 32):
                some = batch.iloc[a : a + 32]
                before, after = _joined(some["keys"], np.uint64), _joined(some["after"], np.uint64)
                known = frequent.count(after)
                rare = known == 0
                out = sums(before, kept(_joined(some["counts"], np.int64), discount), np.where(rare, 0, frequent.share(known)))
                out += [("rare", *b, b"") for b in _blocks(_bucket(after[rare], buckets), after[rare], before[rare])]
                yield from _frames(out, columns)

    def add_rare(rows: pd.DataFrame) -> pd.DataFrame:
        table, rare = rows[rows["kind"] == "words"], rows[rows["kind"] == "rare"]
        counts = _look_up(_joined(rare["keys"], np.uint64), *_word_table(table, counts=np.int64))
        before = _joined(rare["counts"], np.uint64)
        return pd.concat([rows[rows["kind"] != "rare"], pd.DataFrame(sums(before, np.zeros(len(before)), frequent.share(counts)), columns=columns)])

    def weigh(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table, found = rows[rows["kind"] == "words"], rows[rows["kind"] == "sums"]
        words_, counts = _word_table(table, counts=np.int64)
        place = np.searchsorted(words_, _joined(found["keys"], np.uint64))
        own, lower = (np.bincount(place, _joined(found[c], np.float64), len(words_)) for c in ("counts", "more"))
        weights = np.log10((1 - own / (counts + 1)) / np.maximum(1 - lower, frequent.share(0)))
        return pd.DataFrame(_rows(key[0], words_, counts, weights), columns=["bucket", "keys", "counts", "weights"])

    sent = pairs.mapInPandas(send, schema).union(words.select(F.lit("words"), "bucket", "keys", "counts", F.lit(b"")))
    added = _by_bucket(sent, buckets).applyInPandas(add_rare, schema)
    return stored(_by_bucket(added, buckets).applyInPandas(weigh, BLOCKS + ", weights binary"), "histories")


def _frequent_words(words: DataFrame, tokens: int, distinct: int, most: int) -> Frequent:
    """All words above the lowest count that at most ``most`` words reach."""

    def sizes(_, counts):
        c, n = np.unique(np.minimum(counts, max(1, tokens // most) + 1), return_counts=True)
        return pd.DataFrame({"count": c, "words": n})

    # No more than `most` words can have more than this share of all tokens, so higher counts need no telling apart.
    by_count = _summed(words, sizes, "count long, words long", "count")
    total, least = 0, max(by_count, default=1)
    for count in sorted(by_count, reverse=True):
        total += by_count[count][0]
        if total > most:
            break
        least = count
    return Frequent(*_at_least(words, least), tokens, distinct, least)


def score(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 10, shared_words: int = 65_000) -> DataFrame:
    """Learn from all texts outside fold 0 and score all texts.

    A text's tokens are its words (A-Z in lower case) and one end, which also stands before the first word.
    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score`` (by the backoff model). A null or
    empty text is an end alone; without any row to learn from, all tokens are equally unknown.
    ``shared_words`` is how many of the most frequent words every task knows; it doesn't change the results.
    """
    spark = docs.sparkSession
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).cast("long").alias("key"), held_out(key, folds).alias("held_out"), F.col(text).alias("text"))
    training = rows.filter(~F.col("held_out"))
    words = _count_words(training, buckets)
    totals = _summed(words, lambda k, c: pd.DataFrame({"all": [0], "tokens": [c.sum()], "distinct": [len(c)]}), "all int, tokens long, distinct long", "all")
    tokens, distinct = totals.get(0, (0, 0))
    frequent = _frequent_words(words, tokens, distinct, shared_words)
    pairs = _count_pairs(training, frequent, buckets)

    def frequencies(_, counts):
        r, n = np.unique(counts[counts <= DISCOUNTED + 1], return_counts=True)
        return pd.DataFrame({"count": r, "pairs": n})

    discount = discounts({r: n for r, (n,) in _summed(pairs, frequencies, "count long, pairs long", "count").items()})
    histories = _weigh_histories(pairs, words, frequent, discount, buckets)
    frequent.weights = _at_least(histories, frequent.least, "weights", np.float64)[1]

    # At most 2^18 pairs can be this frequent.
    hot_pairs, hot_counts = _at_least(pairs, max(2, tokens >> 18))

    schema = "kind string, bucket int, chunk long, ids array<long>, held array<boolean>, keys binary, after binary, counts binary, weights binary"
    columns = ["kind", "bucket", "chunk", "ids", "held", "keys", "after", "counts", "weights"]

    def send(batches):
        """Score what every task knows; send the rest, with each token's document, to the buckets."""
        part = TaskContext.get().partitionId()
        for number, (batch, found) in enumerate(_portions(batches)):
            chunk = (part << 32) + number
            lengths = np.array([len(f) for f in found])
            doc = np.repeat(np.arange(len(found), dtype=np.uint32), lengths)
            after, before = np.concatenate(found), np.concatenate([np.roll(f, 1) for f in found])
            pair, own, history = pair_keys(before, after), frequent.count(after), frequent.count(before)
            counts = np.where(history > 0, _look_up(pair, hot_pairs, hot_counts), 0)
            known, hot = own > 0, counts > 0
            # Training has every pair of its own texts, so behind a frequent word only the pair's count is missing.
            seen = ~hot & (history > 0) & ~np.repeat(batch["held_out"].to_numpy(bool), lengths)
            scored = hot | seen
            logs = np.log10(np.where(hot, kept(counts, discount), 1)[scored]) - np.log10(history[scored] + 1)
            sums = np.stack([
                lengths,
                np.bincount(doc[known], minlength=len(found)),
                np.bincount(doc[known], np.log10(frequent.share(own[known])), len(found)),
                np.bincount(doc[scored], logs, len(found)),
            ])
            ids = [None if pd.isna(k) else int(k) for k in batch["key"]]
            out = [("docs", chunk % buckets, chunk, ids, batch["held_out"].tolist(), sums.tobytes(), None, None, None)]
            rare, other = ~known, ~scored
            out += [("words", b, chunk, None, None, k, None, d, None) for b, k, d in _blocks(_bucket(after[rare], buckets), after[rare], doc[rare])]
            out += [("seen", b, chunk, None, None, k, None, d, None) for b, k, d in _blocks(_bucket(pair[seen], buckets), pair[seen], doc[seen])]
            place = frequent.bucket_of_pairs(before[other], after[other], buckets)
            out += [("pairs", b, chunk, None, None, k, a, d, None) for b, k, a, d in _blocks(place, before[other], after[other], doc[other])]
            yield from _frames(out, columns)

    def summed(chunk: int, doc: np.ndarray, *values: np.ndarray) -> tuple:
        """A document's tokens known, its base score and its score, as far as these values go."""
        docs_, place = np.unique(doc, return_inverse=True)
        return ("sums", chunk % buckets, chunk, None, None, docs_.tobytes(), None, np.stack([np.bincount(place, v) for v in values]).tobytes(), None)

    def resolve_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Look a bucket's pairs up. The rare words of unseen pairs go on to their own buckets."""
        table, own = rows[rows["kind"] == "pair table"], rows[rows["kind"] == "word table"]
        held = pair_keys(_joined(table["keys"], np.uint64), _joined(table["after"], np.uint64))
        order = np.argsort(held)
        held, held_counts = held[order], _joined(table["counts"], np.int64)[order]
        words_, word_counts, weights = _word_table(own, counts=np.int64, weights=np.float64)
        out = []
        for kind, chunk, k, a, d in rows.loc[rows["kind"].isin(["seen", "pairs"]), ["kind", "chunk", "keys", "after", "counts"]].itertuples(index=False):
            keys, doc = np.frombuffer(k, np.uint64), np.frombuffer(d, np.uint32)
            nothing = np.zeros(len(doc))
            if kind == "seen":
                out.append(summed(chunk, doc, nothing, nothing, np.log10(kept(_look_up(keys, held, held_counts), discount))))
                continue
            after = np.frombuffer(a, np.uint64)
            counts = _look_up(pair_keys(keys, after), held, held_counts)
            history = frequent.count(keys)
            shared = history > 0
            history = np.where(shared, history, _look_up(keys, words_, word_counts))
            weight = np.where(shared, _look_up(keys, frequent.hashes, frequent.weights), _look_up(keys, words_, weights))
            lower = frequent.count(after)
            unseen, rare = counts == 0, (counts == 0) & (lower == 0)
            backed_off = weight + np.where(rare, 0, np.log10(frequent.share(lower)))
            out.append(summed(chunk, doc, nothing, nothing, np.where(unseen, backed_off, np.log10(np.where(unseen, 1, kept(counts, discount))) - np.log10(history + 1))))
            out += [("lower", b, chunk, None, None, w, None, i, None) for b, w, i in _blocks(_bucket(after[rare], buckets), after[rare], doc[rare])]
        return pd.concat([rows[rows["kind"].isin(["docs", "words", "word table"])], pd.DataFrame(out, columns=columns)])

    def resolve_words(rows: pd.DataFrame) -> pd.DataFrame:
        """Look a bucket's rare words up."""
        table = rows[rows["kind"] == "word table"]
        held, held_counts = _word_table(table, counts=np.int64)
        out = []
        for kind, chunk, k, d in rows.loc[rows["kind"].isin(["words", "lower"]), ["kind", "chunk", "keys", "counts"]].itertuples(index=False):
            counts = _look_up(np.frombuffer(k, np.uint64), held, held_counts)
            logs, nothing = np.log10(frequent.share(counts)), np.zeros(len(counts))
            out.append(summed(chunk, np.frombuffer(d, np.uint32), *((counts > 0, logs, nothing) if kind == "words" else (nothing, nothing, logs))))
        return pd.concat([rows[rows["kind"].isin(["docs", "sums"])], pd.DataFrame(out, columns=columns)])

    def assemble(rows: pd.DataFrame) -> pd.DataFrame:
        """Add a chunk's sums up into one row for each document."""
        head = rows[rows["kind"] == "docs"].iloc[0]
        total = np.frombuffer(head["keys"], np.float64).reshape(4, -1).copy()
        for d, s in rows.loc[rows["kind"] == "sums", ["keys", "counts"]].itertuples(index=False):
            docs_ = np.frombuffer(d, np.uint32)
            total[1:, docs_] += np.frombuffer(s, np.float64).reshape(3, -1)
        return pd.DataFrame({"key": pd.array([None if pd.isna(i) else int(i) for i in head["ids"]], "Int64"), "held_out": head["held"], "n_tokens": total[0].astype(np.int64), "n_known": total[1].astype(np.int64),
                             "train_tokens": tokens, "base_score": total[2], "score": total[3]})

    sent, none = rows.mapInPandas(send, schema), F.lit(None)
    sent = sent.union(pairs.select(F.lit("pair table"), "bucket", none.cast("long"), none, none, "keys", "after", "counts", none))
    sent = sent.union(histories.select(F.lit("word table"), "bucket", none.cast("long"), none, none, "keys", none, "counts", "weights"))
    looked_up = _by_bucket(sent, buckets).applyInPandas(resolve_pairs, schema)
    scored = _by_bucket(looked_up, buckets).applyInPandas(resolve_words, schema).groupBy("chunk").applyInPandas(
        assemble, "key long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
    return scored.withColumnRenamed("key", key)
