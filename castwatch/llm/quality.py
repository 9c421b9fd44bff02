"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded, a gated attention weighs the encodings, and the
weighted sum is classified (Ilse et al., 2018). Only documents carry labels; the attention learns which
passages decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwatch.llm.labelled import training_sample

PASSAGE_WORDS = 64
BAG_PASSAGES = 32
# Kinds of bytes whose neighbourhoods describe a passage; the rest are letters beyond ASCII.
KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:", b"!?",
    b"'\"`()[]{}-_", b"|", b"#$%&*+/<=>@\\^~",
]
N_KINDS = len(KINDS) + 1
N_FEATURES = N_KINDS * N_KINDS + 3
_KIND = np.full(256, N_KINDS - 1, np.int64)
for _i, _kind in enumerate(KINDS):
    _KIND[list(_kind)] = _i


def passage_features(text: str | None) -> np.ndarray:
    """One row for each passage of 64 words: how often kinds of characters follow each other, how many
    words are distinct or repeat the word before, and the passage's length. A text without words is one
    passage of zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return np.zeros((1, N_FEATURES), np.float32)
    kinds = _KIND[np.frombuffer(raw, np.uint8)]
    inside = (kinds != 3) & (kinds != 4)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    n = int(passage[-1]) + 1
    pairs = passage[1:] * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:]
    out = np.zeros((n, N_FEATURES), np.float32)
    out[:, :-3] = np.bincount(pairs, minlength=n * N_KINDS**2).reshape(n, -1)
    out[:, :-3] /= np.maximum(out[:, :-3].sum(1, keepdims=True), 1)
    for i in range(n):
        w = words[i * PASSAGE_WORDS : (i + 1) * PASSAGE_WORDS]
        out[i, -3:] = len(set(w)) / len(w), sum(map(bytes.__eq__, w, w[1:])) / len(w), len(w) / PASSAGE_WORDS
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder (``encode``), the gated attention (``tanh``, ``gate``, ``attend``) and the classifier."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of bags whose passages are the rows of ``x`` from each start on; with all steps for training."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["attend"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a /= np.repeat(np.add.reduceat(a, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"sizes": sizes, "h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["classify"] + w["classify0"])}

    def score(self, text: str | None) -> float:
        x = (passage_features(text) - self.mean) / self.scale
        return float(self.forward(x, np.zeros(1, np.int64))["p"][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, epochs: int = 150, rate: float = 0.01) -> AttentionModel:
    """Fit on passage features of documents and their 0/1 labels, by Adam over all bags with weight decay.

    Without both labels every score is the share of label 1 (0.5 without any label).
    """
    rng = np.random.default_rng(7)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    w = {"encode": rng.normal(0, 0.1, (N_FEATURES, hidden)), "encode0": np.zeros(hidden), "tanh": rng.normal(0, 0.3, (hidden, hidden)),
         "gate": rng.normal(0, 0.3, (hidden, hidden)), "attend": np.zeros(hidden), "classify": np.zeros(hidden), "classify0": np.log(share / (1 - share))}
    w = {k: np.asarray(v, np.float32) for k, v in w.items()}
    if len(set(labels.tolist())) < 2:
        return AttentionModel(w, np.zeros(N_FEATURES, np.float32), np.ones(N_FEATURES, np.float32))
    x = np.concatenate(bags)
    mean, scale = x.mean(0), x.std(0) + 0.01
    x = (x - mean) / scale
    starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
    model, moments = AttentionModel(w, mean, scale), {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    for step in range(1, epochs + 1):
        s = model.forward(x, starts)
        d = (s["p"] - labels).astype(np.float32) / len(labels)
        dz = np.repeat(d[:, None] * w["classify"], s["sizes"], 0)
        da = (dz * s["h"]).sum(1)
        de = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, starts), s["sizes"]))
        dtg = de[:, None] * w["attend"]
        dt, dg = dtg * s["g"] * (1 - s["t"] ** 2), dtg * s["t"] * s["g"] * (1 - s["g"])
        dh = (s["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - s["h"] ** 2)
        gradient = {"encode": x.T @ dh, "encode0": dh.sum(0), "tanh": s["h"].T @ dt, "gate": s["h"].T @ dg,
                    "attend": (s["t"] * s["g"]).T @ de, "classify": s["z"].T @ d, "classify0": d.sum()}
        for k, g in gradient.items():
            m, v = moments[k]
            g = g + 1e-4 * w[k]
            moments[k] = m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w[k] = (w[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", folds: int = 5, size: int = 4000) -> AttentionModel:
    """Learn from at most ``size`` labelled documents outside fold 0, and from ``BAG_PASSAGES`` passages,
    spread evenly, of each. Passages are encoded on the executors; only their features come back."""

    def encode(batches):
        for batch in batches:
            found = [passage_features(t) for t in batch["text"]]
            found = [f[np.linspace(0, len(f) - 1, min(len(f), BAG_PASSAGES)).astype(int)] for f in found]
            yield pd.DataFrame({"label": batch["label"], "bag": [f.tobytes() for f in found]})

    rows = training_sample(docs, labels, label, key, text, folds, size).mapInPandas(encode, "label int, bag binary").toPandas()
    rows = rows.sort_values(["label", "bag"])
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in rows["bag"]]
    return fit(bags, rows["label"].to_numpy(np.float32))


def score(text: str | Column, model: AttentionModel) -> Column:
    """The probability, 0 to 1, that a document has label 1. Null and empty texts are scored as a text without words."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return scores(text)
