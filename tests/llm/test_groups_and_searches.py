"""Exact duplicates, hard negatives and conversation prefixes against plain searches over rows that the tests make up."""

import math
import random
from collections import defaultdict
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from castwatch.llm import exact_duplicates, hard_negatives, prefix_trie


def plain_folded(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def test_exact_duplicates(spark):
    long = "Word " * 100_000
    texts = [None, "", "A b", "a B", "a b", "a c", "É", "é", "x" * 300 + "1", "x" * 300 + "2", "X" * 300 + "2", long, long.lower(), long + "y", "one", "İ", "i̇"]
    # The last rows repeat a key, and two keys are null.
    rows = [(k, t, f"note {i}", i) for i, (k, t) in enumerate(zip([*range(len(texts)), 2, 2, None, None], [*texts, "A B", "A B", "one", "lone"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string, bits long")
    found = exact_duplicates.exact_duplicates(docs, carry=("bits",)).toPandas().sort_values("bits")
    groups = defaultdict(list)
    for key, text, _, at in rows:
        groups[plain_folded(text)].append((key, at))
    got = {(int(b)): (None if math.isnan(k) else int(k), int(n)) for b, k, n in zip(found["bits"], found["keep"], found["group_size"])}
    for members in groups.values():
        keep = max((k for k, _ in members if k is not None), default=None)
        assert all(got[at] == (keep, len(members)) for _, at in members)
        stays = found[found["bits"].isin([at for _, at in members]) & found["kept"]]
        assert len(stays) == 1 and (keep is None or stays["doc_id"].iloc[0] == keep)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).collect() == []


def plain_negatives(rows, is_anchor, positives, negatives):
    usable = [(k, n, [math.floor(256 * x) for x in v]) for k, n, v in rows if None not in (k, n, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for key, label, vector in usable:
        if not is_anchor(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), k, n) for k, n, v in usable if k != key)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s]
            out |= {(key, p, rank, k, -s, -n) for rank, (n, k, _) in enumerate(fits[:negatives], 1)}
    return out


def test_hard_negatives(spark):
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [m + rng.gauss(0, 0.5) for m in rng.choice(middles)]) for i in range(400)]
    same = rows[0][2]
    rows += [(400 + i, i % 3, same) for i in range(60)]  # ties
    rows += [(500, None, same), (None, 1, same), (510, 1, None), (520, 1, [1.0, None]), (530, 1, [math.nan, 1.0]), (540, 2, [math.inf]), (550, 1, [3.0, 1.0]), (560, 1, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, block string")
    # What the table holds are floats.
    stored = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = hard_negatives.hard_negatives(table, anchor=F.col("vec_id") % 10 == 0, positives=4, negatives=6)
    got = {tuple(r) for r in found.select("anchor", "positive", "rank", "other", "positive_score", "score").collect()}
    assert got == plain_negatives(stored, lambda k: k % 10 == 0, 4, 6)
    assert hard_negatives.hard_negatives(table.limit(0), anchor=F.lit(True)).collect() == []


def test_cells_come_in_order_of_their_bounds_and_searches_stop_in_time(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-200, 200, (500, 9))
    centres = hard_negatives.learn_centres(vectors[:, :4]), hard_negatives.learn_centres(vectors[:, 4:])
    index = hard_negatives.MultiIndex(np.arange(500), np.zeros(500), vectors, centres)
    cells = list(index.cells(vectors[0]))
    assert sorted(r for _, s in cells for r in range(s.start, s.stop)) == list(range(500))
    assert all(a >= b for (a, _), (b, _) in zip(cells, cells[1:]))
    assert all((index.vectors[rows] @ vectors[0]).max() <= bound for bound, rows in cells)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 20)
    scored = sorted((-int(v @ vectors[0]), k) for k, v in enumerate(vectors) if k)
    windows = [(-(2**62), 2**62), (0, 50_000), (-90_000, -60_000), (2**61, 2**62)]
    for (low, high), (keys, scores) in zip(windows, index.best(0, vectors[0], 0, True, windows, 7)):
        assert list(zip(-scores, keys)) == [r for r in scored if low <= -r[0] <= high][:7]


def plain_trie(conversations):
    members = defaultdict(list)
    for key, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    out = []
    for path, keys in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in below if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(k) for k in keys if len(conversations[k]) == len(path))
        out.append((min(keys), len(path), min(members[path[:-1]]) if path else None, len(keys), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_prefix_trie(spark):
    rng = random.Random(9)
    # Made-up chat turns; few different ones, so that beginnings are shared.
    talks = {k: [(rng.choice(["user", "bot"]), rng.choice(["hi", "", "what é", "no"])) for _ in range(rng.randrange(1, 6))] for k in range(-20, 120)}
    talks |= {200 + k: [("user", "hi")] * 300 for k in range(3)}
    rows = [(k, None if i == 0 else i, None if r == "" else r, t or None, "x") for k, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "hi", "x")], "conv_id long, turn int, role string, text string, path string")
    keys = spark.createDataFrame([(k,) for k in [*talks, 900]], "conv_id long")
    # Shards of a few conversations, so that most nodes are in several.
    nodes, ends = prefix_trie.prefix_trie(turns, conversations=keys, shard_turns=50)
    none = sha256(b"").hexdigest()
    found = nodes.join(prefix_trie.end_digests(ends), "path", "left").select(
        "conv", "depth", "parent_conv", "n_convs", "n_children", "n_leaves", "saved", F.coalesce("ends_sha256", F.lit(none))
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie({**talks, 900: []})
    assert prefix_trie.prefix_trie(turns.limit(0))[0].collect() == []


def test_shards_hold_whole_conversations():
    turns = pd.DataFrame({"conv": [1] * 3 + [2] * 2, "turn": [b"a", b"b", b"c", b"a", b"b"], "chars": 1})
    (nodes,) = prefix_trie._shards([turns[:2], turns[2:]], 100)
    assert nodes["convs"].tolist() == [2, 2, 2, 1] and [list(e) for e in nodes["ends"]] == [[], [], [2], [1]]
