"""Toxic spans by a linear-chain conditional random field over words.

Documents carry labels, words don't. Words are therefore labelled from them: a word is toxic if it, or one
of its beginnings, occurs in many toxic documents and next to no others. The field learns from these
labelled words, with the word and its beginnings as features, so it also finds unseen endings. Its
forward-backward marginals give spans and the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwatch.llm.labelled import training_sample

CHAIN = 32
BEGINNINGS = (4, 5, 6)
WORD = re.compile(r"[^\W_]+")


def lower_words(text: str | None) -> list[str]:
    """The words in lower case, as many as ``WORD`` finds in the text itself: İ alone would become two characters."""
    return WORD.findall(text.replace("İ", "i").lower()) if text else []


def word_features(word: str) -> list[str]:
    """The whole word, marked by a final blank, and its beginnings of 4 to 6 letters."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def toxic_features(sample: DataFrame, support: float = 0.003, odds: float = 30.0, most: int = 20_000) -> dict[str, float]:
    """Features that mark toxic documents, with the logarithm of how much likelier they are there.

    ``sample`` has ``text`` and ``label``. A feature needs toxic documents of at least the share ``support`` of the
    sample, and five, as more rare words are in a few of them by chance the larger the sample is. It must be at least
    ``odds`` times as frequent in toxic documents as in others. At most ``most``, the strongest, are kept.
    """

    def count(batches):
        for batch in batches:
            docs, toxic = Counter(), Counter()
            for t, y in zip(batch["text"], batch["label"]):
                own = {f for w in set(lower_words(t)) for f in word_features(w)}
                docs.update(own)
                if y:
                    toxic.update(own)
            yield pd.DataFrame({"feature": list(docs), "toxic": [toxic[f] for f in docs], "docs": list(docs.values())})

    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    seen = sample.mapInPandas(count, "feature string, toxic long, docs long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
    ratio = F.log(((F.col("toxic") + 0.01) / (toxic + 1)) / ((F.col("docs") - F.col("toxic") + 0.01 + F.col("toxic") * 0.001) / (n - toxic + 1)))
    rows = seen.filter(F.col("toxic") >= max(5, support * n)).select("feature", ratio.alias("odds"), "toxic").filter(F.col("odds") >= float(np.log(odds)))
    return {r["feature"]: r["odds"] for r in rows.orderBy(F.desc("toxic"), "feature").limit(most).collect()}


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def marginals(emission: np.ndarray, used: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (rows): the probability of the toxic state at each place, and the
    expected number of transitions. ``emission`` scores the toxic state against the other; places not in
    ``used`` (at chains' ends) add nothing."""
    n, length = emission.shape
    local = np.stack([np.zeros_like(emission), np.where(used, emission, 0)], 2)
    forward, backward = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    forward[0] = local[:, 0]
    step = np.where(used[:, :, None, None], transition, np.where(np.eye(2) > 0, 0.0, -1e9))
    for t in range(1, length):
        forward[t] = _log_sum(forward[t - 1][:, :, None] + step[:, t], 1) + local[:, t]
    for t in range(length - 2, -1, -1):
        backward[t] = _log_sum(step[:, t + 1] + (backward[t + 1] + local[:, t + 1])[:, None, :], 2)
    total = _log_sum(forward[-1], 1)
    toxic = np.exp(forward[:, :, 1] + backward[:, :, 1] - total).T
    moves = np.zeros((2, 2))
    for t in range(1, length):
        joint = forward[t - 1][:, :, None] + step[:, t] + (backward[t] + local[:, t])[:, None, :] - total[:, None, None]
        moves += np.exp(joint[used[:, t]]).sum(0)
    return toxic * used, moves


class _Emissions(dict):
    """Scores of the toxic state by word, worked out at a word's first use; up to a million are kept."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) > 1_000_000:
            self.clear()
        found = self[word] = self.bias + sum(self.weights.get(f, 0.0) for f in word_features(word))
        return found


@dataclass
class SpanModel:
    """A fitted field: the weight of each feature, the bias of the toxic state and the transition scores."""

    weights: dict[str, float]
    bias: float
    transition: np.ndarray

    def __post_init__(self):
        self.emissions = _Emissions(self.weights, self.bias)
        used = np.tri(CHAIN, dtype=bool)
        # Highest marginals of chains of 1 to 32 words without any feature, which are most.
        self.plain = marginals(np.full((CHAIN, CHAIN), self.bias), used, self.transition)[0].max(1)

    def tag(self, text: str | None) -> tuple[float, list[dict[str, int]]]:
        """The highest marginal of a toxic word, and the spans (``start``, ``end`` in characters) of words
        whose marginal is a half or more. A text without words scores 0."""
        found = lower_words(text)
        if not found:
            return 0.0, []
        n, rows = len(found), -(-len(found) // CHAIN)
        chains = np.full(rows * CHAIN, self.bias)
        chains[:n] = np.fromiter(map(self.emissions.__getitem__, found), np.float64, n)
        chains = chains.reshape(rows, CHAIN)
        marked = np.flatnonzero((chains != self.bias).any(1))
        best = float(max(self.plain[min(n, CHAIN) - 1], self.plain[(n - 1) % CHAIN]))
        if not len(marked):
            return best, []
        places = marked[:, None] * CHAIN + np.arange(CHAIN)
        p = marginals(chains[marked], places < n, self.transition)[0]
        toxic = set(places[p >= 0.5].tolist())
        spans = [{"start": m.start(), "end": m.end()} for i, m in enumerate(WORD.finditer(text)) if i in toxic] if toxic else []
        return max(best, float(p.max())), spans


def fit(chains: list[tuple[list[str], list[int]]], features: dict[str, float], epochs: int = 40, rate: float = 0.3, decay: float = 0.1) -> SpanModel:
    """Fit the field to chains of words and their 0/1 labels by maximising the penalised likelihood with Adam.

    The penalty is the same however many words there are, so a feature of few examples, as in a rare language, keeps its weight.
    ``features`` names the features that get a weight. Without toxic words no word is ever tagged.
    """
    if not any(1 in y for _, y in chains):
        return SpanModel({}, -12.0, np.zeros((2, 2)))
    index = {f: i + 1 for i, f in enumerate(features)}
    width = 1 + len(BEGINNINGS)
    ids, y, used = np.zeros((len(chains), CHAIN, width), np.int64), np.zeros((len(chains), CHAIN)), np.zeros((len(chains), CHAIN), bool)
    for i, (w, labels) in enumerate(chains):
        used[i, : len(w)], y[i, : len(w)] = True, labels
        for t, word in enumerate(w):
            own = [index[f] for f in word_features(word) if f in index]
            ids[i, t, : len(own)] = own
    both = used[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
    x = np.concatenate([np.zeros(len(index) + 1), [-3.0], np.zeros(4)])
    m, v = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, epochs + 1):
        x[0] = 0
        p, moves = marginals(x[ids].sum(2) + x[-5], used, x[-4:].reshape(2, 2))
        off = p - y
        g = np.zeros_like(x)
        g[: len(index) + 1] = np.bincount(ids.ravel(), np.repeat(off.ravel(), width), len(index) + 1)
        g[-5], g[-4:] = off.sum(), (moves - seen).ravel()
        g = (g + decay * x) / used.sum()
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return SpanModel({f: float(x[i]) for f, i in index.items()}, float(x[-5]), x[-4:].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", folds: int = 5, size: int = 8000, chains: int = 4000) -> SpanModel:
    """Learn from at most ``size`` labelled documents outside fold 0, and from at most ``chains`` stretches of them.

    Stretches are those with a word that may be toxic, in clean documents too, and one from anywhere in each document.
    """
    sample = training_sample(docs, labels, label, key, text, folds, size)
    features = toxic_features(sample)

    def cut(batches):
        for batch in batches:
            rows = []
            for t, toxic in zip(batch["text"], batch["label"]):
                w = lower_words(t)
                plain = crc32(t.encode()) % max(1, -(-len(w) // CHAIN)) * CHAIN if w else 0
                for at in range(0, len(w), CHAIN):
                    part = w[at : at + CHAIN]
                    marked = [any(f in features for f in word_features(x)) for x in part]
                    if any(marked) or at == plain:
                        rows.append((part, [int(bool(toxic) and m) for m in marked]))
            yield pd.DataFrame(rows, columns=["words", "tags"])

    cuts = sample.mapInPandas(cut, "words array<string>, tags array<int>").orderBy(F.xxhash64("words"), "words", "tags").limit(chains)
    return fit([(list(r["words"]), list(r["tags"])) for r in cuts.toLocalIterator()], features)


def tag(text: str | Column, model: SpanModel) -> Column:
    """A struct for each document: ``score`` (0 to 1) and ``spans``, the offending words' offsets in characters.

    Null and empty texts score 0 and have no spans.
    """

    @F.pandas_udf("score double, spans array<struct<start int, end int>>")
    def tags(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.tag(t) for t in texts], columns=["score", "spans"])

    return tags(text)
