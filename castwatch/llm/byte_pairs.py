"""Byte-level BPE as a monoid: texts are encoded in halves and joined up a tree.

A cut in the middle of a text only disturbs tokens near it. A blank between two other characters always
starts a new piece of the split pattern, whatever stands further away, so no token reaches across it and
the tokens beyond it are final. Neighbours are joined by encoding anew what lies between the last such
place before the cut and the first one after it; the window grows until it finds them.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
LEAF_IDS = 8192


class BytePairs:
    """Encoder and decoder for a file of token ranks."""

    def __init__(self, ranks_file: str, pattern: str = PATTERN):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        return self._encode(text or "", 0, len(text or ""))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= LEAF_CHARS:
            return self.leaf.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[start:end]`` from those of its parts before and after ``middle``."""
        a, b = _final_place(text, start, middle, -1), _final_place(text, middle, end, 1)
        tail, head = self.leaf.encode_ordinary(text[a:middle]), self.leaf.encode_ordinary(text[middle:b])
        return left[: len(left) - len(tail)] + self.leaf.encode_ordinary(text[a:b]) + right[len(head) :]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids; those of its halves, one after the other."""
        if len(ids) <= LEAF_IDS:
            return self.leaf.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _final_place(text: str, start: int, end: int, step: int) -> int:
    """The last (``step`` -1) or first (1) blank in ``text[start:end]`` with no white space beside it; else the far end."""
    at = end if step < 0 else start
    while True:
        at = text.rfind(" ", start + 1, at) if step < 0 else text.find(" ", at, end - 1)
        if at < 0:
            return start if step < 0 else end
        if at > 0 and not text[at - 1].isspace() and at + 1 < len(text) and not text[at + 1].isspace():
            return at
        at += step > 0


@lru_cache(maxsize=4)
def byte_pairs(ranks_file: str) -> BytePairs:
    """The encoder for a file, loaded once in each process."""
    return BytePairs(ranks_file)


def encode(text: str | Column, ranks_file: str) -> Column:
    """Token ids of each text, without special tokens. Null and empty texts have none."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        coder = byte_pairs(ranks_file)
        # Arrays, as a list takes nine times the memory of its 32-bit ids.
        return pd.Series([np.array(coder.encode(t), np.int32) for t in texts], dtype=object)

    return ids(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def decode(ids: str | Column, ranks_file: str) -> Column:
    """The bytes that token ids stand for; none for null."""

    @F.pandas_udf("binary")
    def content(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: byte_pairs(ranks_file).decode([] if x is None else list(x)))

    return content(ids)
