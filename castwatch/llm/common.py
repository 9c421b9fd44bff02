"""Helpers shared by the document operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwatch.plans.storage import fresh_path


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: runs without ASCII white space, with A-Z in lower case. Null has none."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def fold(key: str | Column, parts: int) -> Column:
    """A stable fold number, 0 to ``parts - 1``, from the key's text. A null key is in no fold (-1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")) % parts, F.lit(-1))


def held_out(key: str, parts: int) -> Column:
    """Whether a row is kept out of training: the rows of fold 0."""
    return fold(key, parts) == 0


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later jobs reuse the rows instead of computing them again, and a lost executor costs no more than
    its running tasks.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    (df.write.partitionBy(partition_by) if partition_by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ADDRESS = ("__file", "__place")


def addressed(docs: DataFrame) -> DataFrame:
    """``docs``, a table read from files, with two columns that name each row: its file and its place there.

    Unlike numbers given in a scan, they are the same in every scan, however the files are split among tasks.
    """
    return docs.withColumns({"__file": F.xxhash64("_metadata.file_path"), "__place": F.col("_metadata.row_index")})


class WordHashes(dict):
    """64-bit hashes of words, each worked out at its first use; up to 500,000 are kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        found = words(text)
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))
