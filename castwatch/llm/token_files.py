"""Token ids in files with a fixed number of bits for each id.

A segment is a run of whole documents. Its bytes are a header, the offset of each block, and the blocks;
a block packs the same number of ids, each in the fewest bits that the vocabulary needs, and can be read
without the others. Spark writes segments as rows, so that files appear only when their task has committed.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castwatch.llm.common import stored

BLOCK_IDS = 1 << 15
SEGMENT_IDS = 1 << 20
HEADER = struct.Struct("<4sIIQ")  # mark, bits of an id, ids in a block, ids in all
MARK = b"IDS1"
TEXTS_AT_ONCE = 512
WORDS_KEPT = 1_000_000


def pack(ids: np.ndarray, vocabulary: int, block: int = BLOCK_IDS) -> bytes:
    """Pack ids below ``vocabulary``. ``block`` is a multiple of 8, so that every block ends with a full byte."""
    bits = max(1, int(vocabulary - 1).bit_length())
    blocks = []
    for at in range(0, len(ids), block):
        part = np.ascontiguousarray(ids[at : at + block], "<u4").view(np.uint8).reshape(-1, 4)
        if bits % 8 == 0:
            blocks.append(part[:, : bits // 8].tobytes())
            continue
        blocks.append(np.packbits(np.unpackbits(part, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes())
    offsets = np.cumsum([0] + [len(b) for b in blocks], dtype="<u8")
    return HEADER.pack(MARK, bits, block, len(ids)) + offsets.tobytes() + b"".join(blocks)


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a segment; only the blocks that hold them are read."""
    mark, bits, block, n = HEADER.unpack_from(data)
    if mark != MARK:
        raise ValueError("not a segment of packed ids")
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    n_blocks = -(-n // block)
    offsets = np.frombuffer(data, "<u8", n_blocks + 1, HEADER.size)
    first, base, out = start // block, HEADER.size + offsets.nbytes, []
    for i in range(first, -(-stop // block)):
        size, count = int(offsets[i + 1] - offsets[i]), min(block, n - i * block)
        if bits % 8 == 0:
            whole = np.zeros((count, 4), np.uint8)
            whole[:, : bits // 8] = np.frombuffer(data, np.uint8, size, base + int(offsets[i])).reshape(count, -1)
            out.append(whole.reshape(-1).view("<u4"))
            continue
        flat = np.unpackbits(np.frombuffer(data, np.uint8, size, base + int(offsets[i])), count=count * bits, bitorder="little")
        wide = np.zeros((count, 32), np.uint8)
        wide[:, :bits] = flat.reshape(count, bits)
        out.append(np.packbits(wide, axis=1, bitorder="little").reshape(-1).view("<u4"))
    return np.concatenate(out)[start - first * block : stop - first * block]


class WordTokenizer:
    """Encodes with a tokenizer file and remembers words.

    The split pattern of byte-level BPE starts a new piece at a blank between two characters that aren't
    white space, so a text's ids are those of its parts between such blanks.
    """

    PART = re.compile(r"(?<=\S)(?= \S)")

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.marks = dict(zip(".,", self._encode([".", ","])))
        # Ids, as bytes, of what stands between two blanks, with the blank before it.
        self.known: dict[str, bytes] = {}
        # Parts with white space at an end or without any character: blanks beside them don't separate.
        self.open: set[str] = set()

    def _encode(self, parts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        """Encode new parts. A point or comma after a letter is a piece of its own, so a word is encoded once for both."""
        self.open.update(w for w in new if not w or w[0].isspace() or w[-1].isspace())
        self.known.update(dict.fromkeys(self.open & new, b""))
        ended = {w for w in new if len(w) > 1 and w[-1] in self.marks and w[-2].isalpha()}
        plain = list({w[:-1] for w in ended}.union(new - ended - self.open).difference(self.known))
        self.known.update(zip(plain, self._encode([" " + w for w in plain])))
        self.known.update((w, self.known[w[:-1]] + self.marks[w[-1]]) for w in ended)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [(t or "").split(" ") for t in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
            self.open.clear()
        self._learn(set().union(*(p[1:] for p in split)).difference(self.known))
        first = self._encode([p[0] for p in split])
        out = []
        for text, parts, start in zip(texts, split, first):
            if not parts[0] or parts[0][-1].isspace() or self.open and not self.open.isdisjoint(parts):
                ids = b"".join(self._encode(self.PART.split(text or "")))
            else:
                ids = start + b"".join(map(self.known.__getitem__, parts[1:]))
            out.append(np.frombuffer(ids, "<u4"))
        return out


@lru_cache(maxsize=4)
def _tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, end each with ``end_id``, and write them in ascending order of ``key`` (null first).

    Returns the written segments: ``part`` and ``segment`` give their order, ``start`` the ids before the
    segment in its part, ``keys`` and ``ends`` its documents and where each ends, and ``data`` the packed
    ids. Null and empty texts have the end id alone. Rows with equal keys stand in any order.
    """

    def segments(batches):
        tokenizer = _tokenizer(tokenizer_file)
        part, number, before, keys, ids, held = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def segment():
            ends = np.cumsum([len(i) for i in ids])
            packed = pack(np.concatenate(ids), max(tokenizer.vocabulary, end_id + 1))
            return pd.DataFrame({"part": [part], "segment": [number], "start": [before], "keys": [keys], "ends": [ends], "data": [packed]})

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                for k, found in zip(rows["key"], tokenizer.encode(rows["text"].tolist())):
                    keys.append(None if pd.isna(k) else int(k))
                    ids.append(np.append(found, np.uint32(end_id)))
                    held += len(ids[-1])
                    if held >= SEGMENT_IDS:
                        yield segment()
                        number, before, keys, ids, held = number + 1, before + held, [], [], 0
        if keys:
            yield segment()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    schema = "part int, segment int, start long, keys array<long>, ends array<long>, data binary"
    return stored(ordered.mapInPandas(segments, schema), "token-ids")


def read_documents(segments: DataFrame, key: str = "doc_id") -> DataFrame:
    """Read each document's ids back: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers)."""
    sizes = segments.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")

    def documents(batches):
        for batch in batches:
            for keys, ends, start, data in zip(batch["keys"], batch["ends"], batch["start"], batch["data"]):
                ids = unpack(data)
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pd.DataFrame({key: pd.array([None if pd.isna(k) else int(k) for k in keys], "Int64"), "start": start + starts, "n_tokens": ends - starts, "ids_crc32": sums})

    # One row for each written part, of which there are no more than shuffle partitions.
    shifted = segments.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
    shifted = shifted.select("keys", "ends", (F.col("start") + F.col("before")).alias("start"), "data")
    return shifted.mapInPandas(documents, f"`{key}` long, start long, n_tokens long, ids_crc32 long")
