"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwatch.llm.common import fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, folds: int, size: int) -> DataFrame:
    """Texts and labels of at most ``size`` labelled documents outside fold 0 of ``folds``.

    The sample is the same in each run: labels are taken in the order of a hash of their key. Its keys are
    so few, by ``size``, that they are broadcast. Returns ``text`` and ``label``; rows without a label or
    key are left out.
    """
    chosen = (
        labels.select(F.col(key).alias("__key"), F.col(label).cast("int").alias("label"))
        .filter(F.col("__key").isNotNull() & F.col("label").isNotNull() & (fold("__key", folds) > 0))
        .orderBy(F.xxhash64("__key"), "__key", "label")
        .limit(size)
    )
    rows = docs.select(F.col(key).alias("__key"), F.col(text).alias("text"))
    return rows.join(F.broadcast(chosen), "__key").select("text", "label")
