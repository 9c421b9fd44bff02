"""A trie of conversation prefixes: which beginnings conversations share, and what sharing them saves.

Conversations are taken in shards of a few thousand, in the order of their keys. A shard is indexed by vertical
bitmaps: each turn at each position has the set of conversations that hold it there, as the bits of one number.
A walk from the root intersects a node's set with these sets; each result is a child, its bits are the child's
conversations. Nodes of different shards are then merged by a hash of their path.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwatch.llm.common import stored

ROOT = bytes(16)
PARTS = "shard long, place int, above int, size int, path binary, depth long, chars long, convs long, least long, ends array<long>"


def shard_nodes(keys: list[int], turns: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """Nodes of one shard, each before its subtree: place, parent's place, path, depth, length of the turn, set of conversations and keys that end there.

    ``keys`` ascend; ``turns`` has each conversation's turns as hash and length.
    """
    postings, finished = defaultdict(int), defaultdict(int)
    for bit, conversation in enumerate(turns):
        finished[len(conversation)] |= 1 << bit
        for position, (turn, _) in enumerate(conversation):
            postings[position, turn] |= 1 << bit
    stack, place = [(ROOT, -1, 0, 0, (1 << len(keys)) - 1)], 0
    while stack:
        path, above, depth, chars, members = stack.pop()
        ended = members & finished[depth]
        yield place, above, path, depth, chars, members, [keys[b] for b in bits(ended)]
        rest = members ^ ended
        while rest:
            turn, length = turns[lowest(rest)][depth]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((blake2b(path + turn, digest_size=16).digest(), place, depth + 1, length, child))
        place += 1


def lowest(members: int) -> int:
    return (members & -members).bit_length() - 1


def bits(members: int) -> Iterator[int]:
    while members:
        yield lowest(members)
        members &= members - 1


def _shard(keys: list[int], turns: list[list[tuple[bytes, int]]]) -> pd.DataFrame:
    nodes = list(shard_nodes(keys, turns))
    size = [1] * len(nodes)
    for place, above, *_ in reversed(nodes[1:]):
        size[above] += size[place]
    rows = [
        (keys[0], place, above, size[place], path, depth, chars, members.bit_count(), keys[lowest(members)], ends)
        for place, above, path, depth, chars, members, ends in nodes
    ]
    return pd.DataFrame(rows, columns=["shard", "place", "above", "size", "path", "depth", "chars", "convs", "least", "ends"])


def _shards(batches: Iterable[pd.DataFrame], shard_turns: int) -> Iterator[pd.DataFrame]:
    """Cut a stream of turns, sorted by conversation, into shards of whole conversations."""
    keys, turns, held = [], [], 0
    for batch in batches:
        for key, turn, chars in zip(batch["conv"].tolist(), batch["turn"], batch["chars"].tolist()):
            if not keys or keys[-1] != key:
                if held >= shard_turns:
                    yield _shard(keys, turns)
                    keys, turns, held = [], [], 0
                keys.append(key)
                turns.append([])
                held += 1
            if turn is not None:
                turns[-1].append((bytes(turn), chars))
                held += 1
    if keys:
        yield _shard(keys, turns)


def _subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard. A node counts only in the shard that holds its smallest conversation."""
    nodes = nodes.sort_values("place")
    above, end = nodes["above"].to_numpy(), (nodes["place"] + nodes["size"]).to_numpy()
    own = (nodes["least"] == nodes["conv"]).to_numpy()
    conv, children = nodes["conv"].to_numpy(), np.zeros(len(nodes), np.int64)
    np.add.at(children, above[1:], own[1:])

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return sums[end] - sums[:-1]

    out = nodes[["path", "depth", "conv", "n_convs"]].copy()
    out["parent_conv"] = pd.array([None, *conv[above[1:]]], dtype="Int64")
    out["children"] = children
    out["leaves"] = below(~nodes["inner"].to_numpy(bool))
    out["saved"] = below((nodes["n_convs"].to_numpy() - 1) * nodes["chars"].to_numpy())
    return out


def prefix_trie(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                conversations: DataFrame | None = None, shard_turns: int = 20_000) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations' beginnings, and the conversations that end at each node.

    Turns are equal if role and text are; nulls count as empty. They are ordered by ``order``, null first, and equal
    places by a hash of the turn. ``conversations`` names keys that count even without a turn; rows without a key are
    left out. Keys are integers. Only hashes of turns leave the scan, so texts may have any length; one conversation's
    hashes must fit in a task. A shard ends with the conversation that brings it to ``shard_turns``.

    Returns two tables. Nodes: ``path`` (the node's hash), ``depth`` (0: the root), ``conv`` (the smallest conversation),
    ``parent_conv`` (the parent's; null for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved`` (characters
    that conversations after the first needn't store again, in the node and all below it). Ends: ``path``, ``shard`` and
    ``ends``, the ascending keys that end at the node; later shards hold larger keys. No conversations give no rows.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    turn = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col(key).cast("long").alias("conv"), F.col(order).alias("at"), turn.alias("turn"), F.length(text).cast("long").alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).cast("long").alias("conv"), F.lit(0).cast("long").alias("chars")), allowMissingColumns=True)
    sorted_rows = rows.filter("conv is not null").repartitionByRange("conv").sortWithinPartitions("conv", "at", "turn")
    parts = stored(sorted_rows.select("conv", "turn", "chars").mapInPandas(lambda batches: _shards(batches, shard_turns), PARTS), "trie-shards")
    merged = parts.groupBy("path").agg(F.sum("convs").alias("n_convs"), F.min("least").alias("conv"), F.max(F.col("size") > 1).alias("inner"))
    columns = ["shard", "place", "above", "size", "depth", "chars", "least"]
    schema = "path binary, depth long, conv long, n_convs long, parent_conv long, children long, leaves long, saved long"
    sums = parts.select("path", *columns).join(merged, "path").groupBy("shard").applyInPandas(_subtrees, schema)
    once = [F.min(c).alias(c) for c in ("depth", "conv", "parent_conv", "n_convs")]
    nodes = sums.groupBy("path").agg(*once, F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    return nodes, parts.filter(F.size("ends") > 0).select("path", "shard", "ends")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ascending end list, as decimal numbers joined by commas: ``path``, ``ends_sha256``.

    Lists are read one after the other, so a node where very many conversations end needs no more memory than others.
    """

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = state = None
        for batch in batches:
            done = []
            for at, keys in zip(batch["path"], batch["ends"]):
                text = ",".join(map(str, keys.tolist())).encode()
                if bytes(at) == path:
                    state.update(b"," + text)
                    continue
                if path is not None:
                    done.append((path, state.hexdigest()))
                path, state = bytes(at), sha256(text)
            yield pd.DataFrame(done, columns=["path", "ends_sha256"])
        if path is not None:
            yield pd.DataFrame([(path, state.hexdigest())], columns=["path", "ends_sha256"])

    return ends.repartition("path").sortWithinPartitions("path", "shard").mapInPandas(digest, "path binary, ends_sha256 string")
