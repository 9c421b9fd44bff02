"""Each document operator applied to a whole table of a folder, with results that are easy to compare.

Every function takes the session and a folder with the tables ``documents``, ``labels``, ``pages`` and
``benchmark`` as Parquet. Tokenizer files come from ``tokenizers``, by default the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castwatch.llm import byte_pairs, decontamination, exact_duplicates, language_model, lines, quality, shards, simhash, token_files, toxicity, web_pages
from castwatch.llm.common import held_out

QUALITY_FOLDS = TOXICITY_FOLDS = 5
GOOD_FROM = 0.3
TOXIC_FROM = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, threshold=2)
    fingerprint = F.lpad(F.lower(F.hex("print")), 16, "0")
    return found.select("doc_id", fingerprint.alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of good quality, learned from labelled documents that aren't held out."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels"), folds=QUALITY_FOLDS)
    scored = docs.select("doc_id", held_out("doc_id", QUALITY_FOLDS).alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and its offending words' offsets, learned from labelled documents that aren't held out."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"), folds=TOXICITY_FOLDS)
    tagged = docs.select("doc_id", held_out("doc_id", TOXICITY_FOLDS).alias("held_out"), toxicity.tag("text", model).alias("tagged"))
    predicted = (F.col("tagged.score") >= TOXIC_FROM).cast("int")
    return tagged.select("doc_id", "held_out", "tagged.score", predicted.alias("predicted"), "tagged.spans")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability by word counts and by the backoff model, learned from nine tenths of all documents."""
    return language_model.score(table(spark, folder, "documents"), folds=10)


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, each with the sources in the table's proportions."""
    placed = shards.interleave(table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def line_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document, and whether it is kept after its failing lines are removed.

    Documents with fewer than 50 words, or with over half of their words in repeated windows, fail beforehand.
    """
    judged = table(spark, folder, "documents").select("doc_id", lines.text_statistics("text").alias("s"), lines.clean_lines("text").alias("c"))
    failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    return judged.select("doc_id", "s.*", failed.alias("base_failed"), (~failed & F.col("c.kept")).alias("kept"), F.col("c.lost").alias("lost_share"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = web_pages.extract_main_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def byte_pair_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        coder, rows = byte_pairs.byte_pairs(ranks), []
        for text in texts:
            ids = coder.encode(text)
            rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(coder.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, folder, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def packed_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids in packed files and read each document's place, length and checksum back."""
    written = token_files.write_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=0)
    return token_files.read_documents(written)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and where it lies; clean documents have no row."""
    return decontamination.find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays of all whose texts equal its own, apart from the case of A-Z."""
    docs = table(spark, folder, "documents").withColumn("text_sha256", F.sha2(exact_duplicates.normalised("text"), 256))
    found = exact_duplicates.exact_duplicates(docs, carry=("text_sha256",))
    return found.select("doc_id", F.col("keep").alias("keep_id"), "group_size", "kept", "text_sha256")
