"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut in two halves, each with its own few centres; the nearest centres of the halves are a vector's
cell. The score of an anchor with a vector is the sum of two half scores, and a half score is at most that of
the centre plus the centre's radius times the length of the anchor's half. A heap yields the cells of a block in
falling order of the summed bounds. A search ends when no cell left can change the result, so results are exact.

The table is dealt into blocks. Anchors stream past each block, and only the best rows of a block leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castwatch.llm.common import stored

CENTRES = 16
SAMPLE = 4096  # vectors that the centres are learned from
BLOCK_ROWS = 100_000
ROWS_AT_ONCE = 512
FOUND = "anchor long, positive long, positive_score long, other long, score long"
ARROW = pa.schema([(name, pa.int64()) for name in ("anchor", "positive", "positive_score", "other", "score")])


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * vectors @ centres.T, axis=1)


def learn_centres(vectors: np.ndarray, count: int = CENTRES, steps: int = 10) -> np.ndarray:
    """Centres of ``vectors`` by k-means, started at evenly spaced rows of the sample."""
    if not len(vectors):
        return np.zeros((1, vectors.shape[1]))
    centres = vectors[np.linspace(0, len(vectors) - 1, min(count, len(vectors))).astype(int)].astype(float)
    for _ in range(steps):
        at = nearest(vectors, centres)
        for c in np.unique(at):
            centres[c] = vectors[at == c].mean(0)
    return centres


class MultiIndex:
    """The rows of one block, sorted by cell, with the radius of each centre in this block."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: tuple[np.ndarray, np.ndarray]):
        self.centres, cut = centres, centres[0].shape[1]
        self.halves = slice(0, cut), slice(cut, None)
        at = [nearest(vectors[:, half], c) for half, c in zip(self.halves, centres)]
        self.radii = []
        for half, c, a in zip(self.halves, centres, at):
            radius = np.full(len(c), -np.inf)  # stays for centres without rows
            np.maximum.at(radius, a, np.sqrt(((vectors[:, half] - c[a]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = at[0] * len(centres[1]) + at[1]
        order = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[order], np.arange(len(centres[0]) * len(centres[1]) + 1))
        self.keys, self.labels, self.vectors = keys[order], labels[order], vectors[order]
        self.floats, self.largest = self.vectors.astype(float), float(np.abs(vectors.astype(float)).max(initial=0))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells with rows, in falling order of the bound on their scores with ``anchor``."""
        bounds, orders = [], []
        for half, centres, radius in zip(self.halves, self.centres, self.radii):
            part = anchor[half].astype(float)
            bound = centres @ part + np.linalg.norm(part) * radius if part.size else np.where(radius < 0, radius, 0.0)
            order = np.argsort(-bound, kind="stable")[: np.count_nonzero(radius >= 0)]
            orders.append(order.tolist())
            bounds.append(bound[order].tolist())
        (first, second), (rows, columns) = bounds, orders
        slack = 1e-6 + 1e-9 * self.largest * float(np.abs(anchor).sum())  # of rounding
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(second):
                heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            cell = rows[i] * len(self.centres[1]) + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield slack - bound, slice(self.starts[cell], self.starts[cell + 1])

    def scores(self, anchor: np.ndarray, rows: np.ndarray) -> np.ndarray:
        exact = self.largest * float(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53
        return (self.floats[rows] @ anchor.astype(float)).astype(np.int64) if exact else self.vectors[rows] @ anchor

    def best(self, key: int, anchor: np.ndarray, label: int, same: bool, windows: list[tuple[int, int]], limit: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (inclusive), the ``limit`` best rows in it: keys and scores.

        Rows have the anchor's label if ``same``, else another; the anchor itself is left out. Equal scores are ordered by key.
        """
        none = np.zeros(0, np.int64)
        found, open_windows = [(none, none)] * len(windows), set(range(len(windows)))
        waiting, held = [], 0

        def take() -> None:
            rows = np.concatenate([np.arange(s.start, s.stop) for s in waiting])
            rows = rows[((self.labels[rows] == label) == same) & (self.keys[rows] != key)]
            scores, keys = self.scores(anchor, rows), self.keys[rows]
            for w in open_windows:
                fits = (scores >= windows[w][0]) & (scores <= windows[w][1])
                if fits.any():
                    k, s = np.concatenate([found[w][0], keys[fits]]), np.concatenate([found[w][1], scores[fits]])
                    top = np.lexsort((k, -s))[:limit]
                    found[w] = k[top], s[top]

        for bound, rows in self.cells(anchor):
            if held >= ROWS_AT_ONCE:
                take()
                waiting, held = [], 0
                # No cell from here on has a score above ``bound``.
                open_windows -= {w for w in open_windows if bound < windows[w][0] or (len(found[w][0]) == limit and bound < found[w][1][-1])}
                if not open_windows:
                    return found
            waiting.append(rows)
            held += rows.stop - rows.start
        if waiting:
            take()
        return found


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones are filled up with zeros."""
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == dims).all():
        return values.reshape(len(lengths), dims)
    out = np.zeros((len(lengths), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = values
    return out


def _search(rows: DataFrame, asked: DataFrame, centres: tuple[np.ndarray, np.ndarray], limit: int, least: int = 0, most: int = 0) -> DataFrame:
    """The best rows of each block for each anchor: of its label, or between two shares of its positives' scores."""
    dims = sum(c.shape[1] for c in centres)
    everything = np.iinfo(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, index, waiting = None, None, []
        for batch in batches:
            blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            cuts = [0, *(np.flatnonzero((np.diff(blocks) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1).tolist(), len(blocks)]
            out = []
            for start, stop in zip(cuts, cuts[1:]):
                if start == stop:
                    continue
                if blocks[start] != block:
                    block, index, waiting = blocks[start], None, []
                part = batch.slice(start, stop - start)
                keys, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("key", "label"))
                vectors = _matrix(part.column("vector"), dims)
                if not asks[start]:
                    waiting.append((keys, labels, vectors))
                    continue
                if index is None:
                    if not waiting:
                        continue
                    index, waiting = MultiIndex(*map(np.concatenate, zip(*waiting)), centres), []
                for key, label, vector, positives in zip(keys.tolist(), labels.tolist(), vectors, part.column("positives").to_pylist()):
                    if positives is None:
                        out += [(key, None, None, k, s) for k, s in zip(*map(np.ndarray.tolist, index.best(key, vector, label, True, [(everything.min, everything.max)], limit)[0]))]
                        continue
                    windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in positives]
                    for p, (k, s) in zip(positives, index.best(key, vector, label, False, windows, limit)):
                        out += [(key, p["key"], p["score"], *pair) for pair in zip(k.tolist(), s.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], schema=ARROW)

    copies = asked.select(F.explode("blocks").alias("block"), F.lit(True).alias("asks"), "key", "label", "vector", "positives")
    stream = rows.select("block", F.lit(False).alias("asks"), "key", "label", "vector").unionByName(copies, allowMissingColumns=True)
    return stream.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(search, FOUND)


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
                   positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best rows of other labels whose
    score lies between ``least`` and ``most`` percent of the positive's.

    Components are rounded down to multiples of 1 / ``scale``; a score is the inner product of these whole numbers
    and must fit a long. Higher scores come first, then smaller keys. ``anchor`` is a condition that picks a small
    share of the rows. Rows with a null key, label or vector, or with a null or non-finite component take no part;
    shorter vectors are filled up with zeros. Keys and labels are integers. Rows with a repeated key count each, but
    never as a partner of their own key.

    Returns ``anchor``, ``positive``, ``positive_score``, ``other``, ``score`` and ``rank`` (from 1). An anchor without a
    positive, or a positive without a fitting row, has none; an empty table gives no rows.
    """
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & F.forall("raw", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("raw", lambda x: F.floor(x * scale)).alias("vector")
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("raw"), anchor.alias("asks"))
    rows = stored(rows.filter(usable).select("key", "label", whole, F.coalesce("asks", F.lit(False)).alias("asks")), "vectors")
    count, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = rows.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).select("vector").toArrow().column("vector").combine_chunks()
    learned = _matrix(sample, dims or 0)
    centres = learn_centres(learned[:, : learned.shape[1] // 2]), learn_centres(learned[:, learned.shape[1] // 2 :])
    # Small tables are spread over some tasks too; large ones have blocks of a fixed size.
    blocks = max(-(-count // BLOCK_ROWS), min(48, -(-count // 4096)), 1)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"))
    asked = rows.filter("asks").select("key", "label", "vector", F.sequence(F.lit(0), F.lit(blocks - 1)).alias("blocks"))
    pair = "array<struct<key: long, score: long>>"
    own = _search(rows, asked.withColumn("positives", F.lit(None).cast(pair)), centres, positives)
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "other"))
    best = own.withColumn("place", place).filter(F.col("place") <= positives).groupBy("anchor").agg(
        F.collect_list(F.struct(F.col("other").alias("key"), "score")).alias("positives")
    )
    found = _search(rows, asked.join(best, asked["key"] == best["anchor"]), centres, negatives, least, most)
    rank = F.row_number().over(Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= negatives)
