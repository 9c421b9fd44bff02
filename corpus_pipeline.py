"""Prepare a training corpus: from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept, and the folder with the tables;
it returns the documents that it keeps, with all their columns. The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.llm import byte_pairs, decontamination, quality, simhash, toxicity
from castwatch.llm.common import stored
from castwatch.llm.queries import GOOD_FROM, QUALITY_FOLDS, TOXIC_FROM, TOXICITY_FOLDS, table, tokenizer_file


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely enough to be of good quality."""
    model = quality.train(docs, table(spark, sf_dir, "labels"), folds=QUALITY_FOLDS)
    return docs.filter(quality.score("text", model) >= GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic span."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"), folds=TOXICITY_FOLDS)
    return docs.filter(toxicity.tag("text", model)["score"] < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer."""
    return simhash.drop_near_duplicates(docs, shingle=3, threshold=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text and check that its ids decode to it: ``doc_id``, ``n_tokens``, ``token_ids``, ``restored``."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = docs.select("doc_id", "text", byte_pairs.encode("text", ranks).alias("token_ids"))
    restored = byte_pairs.decode("token_ids", ranks) == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", restored.alias("restored"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written before the next one starts."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
