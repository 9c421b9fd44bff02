"""Document operators against plain statements of their results, on small tables that the tests make up."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from castwatch.llm import byte_pairs, decontamination, language_model, lines, quality, shards, simhash, token_files, toxicity, web_pages
from castwatch.llm.graph import connected_components

SCHEMA = "doc_id long, text string, source string, print string, row long, slice string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = prose(1, 400)
    changed = base.split()
    changed[200] = "other"
    odd = [None, "", " \t\n ", "one", "one two", "The THE the\nThe THE the\nx", "a  b \n c", "é ü ß x", "|".join("abc"), prose(2, 30_000)]
    return [base, base, " ".join(changed), base.upper(), *odd, *[prose(i, 80) for i in range(10, 40)]]


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    """Rows with clashing column names, a null key and a repeated key."""
    keys = [*range(len(texts) - 2), None, 3]
    rows = [(k, t, None if i % 7 == 0 else f"s{i % 3}", "x", 1, "y") for i, (k, t) in enumerate(zip(keys, texts))]
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def plain_words(text):
    return (text or "").encode().lower().split()


def test_fingerprints_and_groups(docs, none):
    def plain_print(text):
        w = plain_words(text)
        grams = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.toPandas()
    prints = [plain_print(t) for t in rows["text"]]
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 2:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    least = {g: min((k for k, h in zip(rows["doc_id"], group) if h == g and k == k), default=None) for g in group}
    want = Counter((p, least[g]) for p, g in zip(prints, group))
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r["print"] % 2**64, r["component"]) for r in found) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.count() == len(least) and kept.columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0 == simhash.drop_near_duplicates(none).count()


def test_anchors_meet_for_all_prints_within_the_threshold():
    rng = np.random.default_rng(5)
    value = int(rng.integers(0, 2**63))
    near = [value ^ (1 << a) ^ (1 << b) for a, b in combinations(range(46), 2)]
    homes = {int(a[0]) for a in simhash.anchors(np.array(near, np.int64), 0)}
    assert homes <= set(simhash.anchors(np.array([value]), 2)[0].tolist())


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(5, 5), (101, 100)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(edges).collect()} == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_toxic_spans_keep_their_place_behind_letters_with_a_longer_lower_case():
    model = toxicity.SpanModel({"badword ": 12.0}, -6.0, np.zeros((2, 2)))
    text = "İİ İstanbul a BADWORD b"
    score, spans = model.tag(text)
    assert score > 0.5 and [text[s["start"] : s["end"]] for s in spans] == ["BADWORD"]


def test_quality_and_toxicity_find_held_out_documents(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(400):
        words = prose(1000 + i, 120).split()
        bad, toxic = i % 4 == 0, i % 4 == 1
        if bad:
            words = [w + "$$$" for w in words]
        if toxic:
            words[rng.randrange(120)] = "grobian" + rng.choice(["a", "en", "isch", "ou"])  # made-up insult
        rows.append((i, " ".join(words)))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, None), (1001, ""), (None, "x")]
    frame, marks = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    scores = dict(frame.select("doc_id", quality.score("text", quality.train(frame, marks))).collect())
    assert np.mean([(scores[i] >= 0.3) == (i % 4 != 0) for i in held]) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    tagged = {r[0]: r[1] for r in frame.select("doc_id", toxicity.tag("text", toxicity.train(frame, marks))).collect()}
    assert np.mean([(tagged[i]["score"] >= 0.5) == (i % 4 == 1) for i in held]) > 0.95
    text, spans = rows[1][1], tagged[1]["spans"]
    assert [text[s["start"] : s["end"]][:7] for s in spans] == ["grobian"]
    assert tagged[1000]["score"] == tagged[1001]["score"] == 0
    nothing = frame.limit(0)
    assert quality.train(nothing, marks.limit(0)).score("x") == 0.5
    assert toxicity.train(nothing, marks.limit(0)).tag("x")[0] < 0.5


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(1)
    emission, transition = rng.normal(size=(1, 6)), rng.normal(size=(2, 2))
    weights = {}
    for tags in np.ndindex(*[2] * 6):
        weights[tags] = np.exp(sum(emission[0][list(map(bool, tags))]) + sum(transition[a, b] for a, b in zip(tags, tags[1:])))
    want = [sum(w for t, w in weights.items() if t[i]) / sum(weights.values()) for i in range(6)]
    assert np.allclose(toxicity.marginals(emission, np.ones((1, 6), bool), transition)[0][0], want)


def test_language_model_scores(docs, none):
    rows = docs.toPandas()
    held = [k == k and zlib.crc32(str(int(k)).encode()) % 10 == 0 for k in rows["doc_id"]]
    tokens = [[*plain_words(t), None] for t in rows["text"]]
    counts = Counter(w for t, h in zip(tokens, held) if not h for w in t)
    total = sum(counts.values())
    base = [sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t) for t in tokens]
    want = sorted((len(t), sum(w in counts for w in t), round(b, 4)) for t, b in zip(tokens, base))
    found = language_model.score(docs, shared_words=50).toPandas()
    assert np.allclose(sorted(zip(found["n_tokens"], found["n_known"], found["base_score"].round(4))), want)
    assert set(found["train_tokens"]) == {total} and found["held_out"].sum() == sum(held)
    assert found["score"].sum() > found["base_score"].sum() and np.isfinite(found["score"]).all()
    assert language_model.score(none).count() == 0


@pytest.mark.parametrize("shared_words", [1, 20, 65_000])
def test_every_word_has_a_history_of_its_own(docs, shared_words):
    """Scores equal those of a plain model without any classes, whose probabilities sum to one after every word."""
    rows = docs.toPandas()
    held = [k == k and zlib.crc32(str(int(k)).encode()) % 10 == 0 for k in rows["doc_id"]]
    tokens = [[*plain_words(t), None] for t in rows["text"]]
    learned = [t for t, h in zip(tokens, held) if not h]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip([None, *t], t))
    discount = language_model.discounts(Counter(pairs.values()))
    follow = {}
    for (a, b), n in pairs.items():
        follow.setdefault(a, {})[b] = n * (discount[n] if n <= 5 else 1) / (words[a] + 1)

    def lower(w):
        return (words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))

    weight = {a: (1 - sum(f.values())) / (1 - sum(map(lower, f))) for a, f in follow.items()}

    def probability(a, b):
        return follow.get(a, {}).get(b) or weight.get(a, 1) * lower(b)

    for a in [None, b"the", b"w17", b"never seen"]:
        assert sum(probability(a, b) for b in [*words, b"never seen"]) == pytest.approx(1)
    want = sorted((len(t), sum(np.log10(probability(a, b)) for a, b in zip([None, *t], t))) for t in tokens)
    found = language_model.score(docs, shared_words=shared_words).toPandas()
    assert np.allclose(sorted(zip(found["n_tokens"], found["score"])), want)


def test_language_model_keeps_rows_small(spark):
    """However many words and pairs a bucket has, they come in rows of bounded size, and scores don't depend on the buckets."""
    docs = spark.createDataFrame([(i, " ".join(f"w{(i * 400 + k) % 50_000}" for k in range(500))) for i in range(125)], "doc_id long, text string")
    words = language_model._count_words(docs, 2)
    frequent = language_model._frequent_words(words, 62_625, 50_001, 10)
    for table, entries in ((words, 50_001), (language_model._count_pairs(docs, frequent, 2), 50_250)):
        sizes = [len(r["keys"]) // 8 for r in table.collect()]
        assert max(sizes) <= 1 << 14 and sum(sizes) == entries
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 8):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append(language_model.score(docs, shared_words=10).toPandas().sort_values("doc_id"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert all(np.allclose(found[0][c], found[1][c]) for c in ("n_known", "base_score", "score"))


def test_shards_hold_equal_counts_and_the_same_mixture(docs, none):
    found = shards.interleave(docs, 4).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and len(found) == docs.count()
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    for _, of_source in found.groupby("source", dropna=False):
        each = of_source.groupby("shard").size().reindex(range(4), fill_value=0)
        assert each.max() - each.min() <= 2
    assert Counter(found["text_crc32"]) == Counter(zlib.crc32((t or "").encode()) for t in docs.toPandas()["text"])
    assert shards.interleave(none, 4).count() == 0


def test_text_statistics(docs, none):
    for r in docs.select("text", lines.text_statistics("text").alias("s")).collect():
        text = r["text"] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        with_word = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        repeated = {i + k for i, g in enumerate(windows) if often[g] > 1 for k in range(3)}
        assert tuple(r["s"]) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(with_word) - len(set(with_word)), len(repeated))
    assert none.select(lines.text_statistics("text")).count() == 0


def test_failing_lines_go_and_too_much_loss_rejects(spark):
    good = "A plain sentence, with a comma and an end."
    cases = {good: (good, True), f"{good}\nHome | News | About | Help\n{good}": (f"{good}\n{good}", True), "buy!! now!! cheap!! here!!": ("", False), f"All rights reserved.\n{good}": (good, True), "": ("", True), None: ("", True)}
    for r in spark.createDataFrame([(t,) for t in cases], "text string").select("text", lines.clean_lines("text").alias("c")).collect():
        assert (r["c"]["text"], r["c"]["kept"]) == cases[r["text"]]


def test_main_text_of_pages(spark):
    def page(i, extra=""):
        items = "".join(f"<li><a href='/{k}'>item {i} {k}</a></li>" for k in range(i % 4 + 1))
        body = "".join(f"<p>Part {k} of <b>page</b>&nbsp;{i} &amp; more\n text.<br>" for k in range(i % 5 + 1))
        return f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><ul>{items}</ul></nav>{extra}<div class='post'><h1>Title {i}</h1>{body}</div><div class='comments'>bad</div><footer>&copy; {i}</footer></body></html>"

    rows = [(i, "http://a.example/x", page(i, "<div class='ad'>buy</div>" if i % 2 else ""), "c") for i in range(12)]
    rows += [(20, None, None, "c"), (21, "http://b.example", "", "c"), (22, "http://c.example", "no <b>markup</b> at all", "c"), (23, "http://d.example", page(3), "c")]
    found = {r["page_id"]: r["main_text"] for r in web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")).collect()}
    for i, own in [*((i, i) for i in range(12)), (23, 3)]:
        assert found[i] == " ".join([f"Title {own}"] + [f"Part {k} of page {own} & more text." for k in range(own % 5 + 1)])
    assert (found[20], found[21], found[22]) == ("", "", "no markup at all")


def test_main_text_keeps_all_parts_of_an_article(spark):
    def page(i):
        menu = "".join(f"<li><a href='/{k}'>Link {i} {k}</a>" for k in range(3))
        cells = f"<table><tr><td>Cell {i} with most of the text of this page<td>and more of it, {i}</table>"
        return f"<html><body><div><ul>{menu}</ul></div><article><h1><a href='/'>Title {i}</a></h1><p>Intro {i}<div class='content'><p>Body {i}, much longer than the intro.{cells}</div>End {i}</article></body></html>"

    rows = [(i, "http://a.example/x", page(i)) for i in range(6)]
    found = dict(web_pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).select("page_id", "main_text").collect())
    for i in range(6):
        assert found[i] == f"Title {i} Intro {i} Body {i}, much longer than the intro. Cell {i} with most of the text of this page and more of it, {i} End {i}"


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a</p><img class='banner' src='x'><p>b</p><hr class=footer>c", "a b c"),
        ("<div><p class='notice'>x<p>a</div>b", "a b"),
        ("<ul><li class='menu'>x<ul><li>y</ul>z<li>a</ul>b", "a b"),
        ("<table><tr><td class='ad'>x<td>a<tr class='ad'><td>x<tr><td>b</table>c", "a b c"),
        ("<div><div class='ad'><p>x<section>y</section></div>a</div>b", "a b"),
        ("<section><div class='cookie-notice'>x</section>a", "a"),
        ("<div class='has-sidebar no-comments'>a</div><div class='post sidebar'>x</div>", "a"),
        ("<html><head><title>x</title><body>a</body></html>b", "a b"),
        ("<form><p>a</form>", "a"),
    ],
)
def test_asides_end_where_their_element_ends(page, text):
    assert web_pages.main_text(page, []) == text


def test_byte_pairs_join_to_what_the_whole_text_gives(monkeypatch):
    coder = byte_pairs.BytePairs(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rng = random.Random(4)
    pieces = ["a", "word", " ", "  ", "\n", "\t", "'s", "'r", "e", "é", "\x1c", "12", "!", "\r\n", "'", "漢", "🙂", "<|endoftext|>"]
    monkeypatch.setattr(byte_pairs, "LEAF_IDS", 5)
    for i in range(3000):
        monkeypatch.setattr(byte_pairs, "LEAF_CHARS", 1 + i % 9)
        text = "".join(rng.choices(pieces, k=rng.randrange(60)))
        ids = coder.encode(text)
        assert ids == coder.leaf.encode_ordinary(text) and coder.decode(ids) == text.encode()
    assert coder.encode(None) == []


@pytest.mark.parametrize("vocabulary", [2, 300, 50_257, 70_000, 1 << 24])
def test_packed_ids_are_read_back_from_any_place(vocabulary):
    ids = np.random.default_rng(2).integers(0, vocabulary, 10_001).astype(np.uint32)
    data = token_files.pack(ids, vocabulary, 1024)
    assert (token_files.unpack(data) == ids).all() and (token_files.unpack(data, 1000, 5001) == ids[1000:5001]).all()
    assert len(token_files.unpack(token_files.pack(ids[:0], vocabulary))) == 0


def test_token_files_hold_every_document_in_order(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    rows = docs.toPandas()
    want = Counter(zlib.crc32(np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4").tobytes()) for t in rows["text"])
    found = token_files.read_documents(token_files.write_tokens(docs, file)).toPandas().sort_values("start")
    assert Counter(found["ids_crc32"]) == want
    assert found["start"].tolist() == [0, *found["n_tokens"].cumsum()[:-1]] and found["doc_id"].dropna().is_monotonic_increasing
    assert token_files.read_documents(token_files.write_tokens(none, file)).count() == 0


def test_benchmark_passages_are_found_with_substitutions(spark, docs, none, tmp_path):
    items = [(1, prose(501, 40)), (2, prose(502, 13)), (3, "too short an item"), (4, None), (5, prose(501, 40))]
    changed = items[0][1].split()
    for at in (3, 11, 20, 29, 38):
        changed[at] = "other"
    rows = [(1, f"{prose(1, 30)} {items[0][1].upper()} {prose(2, 20)}"), (2, " ".join(changed)), (3, prose(3, 5000) + " " + items[1][1]), (4, prose(4, 300)), (5, None), (6, items[2][1]), (7, " ".join(items[0][1].split()[::2]))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "d"))
    table, benchmark = spark.read.parquet(str(tmp_path / "d")), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["at_word"], r["n_words"]) for r in decontamination.find_overlaps(table, benchmark).collect()}
    assert found == {(1, 1): (30, 40), (1, 5): (30, 40), (2, 1): (0, 40), (2, 5): (0, 40), (3, 2): (5000, 13), (6, 3): (0, 4)}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(table, benchmark).collect()) == [4, 5, 7]
    assert decontamination.find_overlaps(none, benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_items_of_all_lengths_equal_a_search_at_every_place(spark):
    """Items of 1 to 20,000 words, with as many words changed as may be and one more, and texts that repeat a few words."""

    def holds(text, item):
        width = min(13, len(item))
        most = 2 if width == 13 else 1 if width >= 8 else 0
        stretches = [item[i : i + width] for i in range(len(item) - width + 1)]
        return any(sum(a != b for a, b in zip(text[p : p + width], s)) <= most for s in stretches for p in range(len(text) - width + 1))

    rng, items, docs = random.Random(8), {}, {}
    for number, length in enumerate([1, 2, 5, 7, 8, 9, 11, 12, 13, 14, 30]):
        items[number] = [f"i{number}w{k}" for k in range(length)]
        for changes in range(4):
            words = list(items[number])
            for at in rng.sample(range(length), min(changes, length)):
                words[at] = "changed"
            docs[10 * number + changes] = prose(number, 40).split() + words + prose(changes, 20).split()
    items |= {50: ["x"] * 20 + ["end"], 51: ["x", "y", "z"] * 10, 52: ["x"] * 9, 53: []}
    docs |= {500: ["x"] * 60 + ["end"], 501: ["y", "z", "x"] * 30, 502: ["x"] * 12, 503: ["x"] * 8 + ["q"] + ["x"] * 9, 504: []}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if item and holds(text, item)}
    # One item of very many words, half of it in a document, and one long text of a single word.
    items[60] = [f"long{k}" for k in range(20_000)]
    docs |= {600: items[60][5000:15_000], 601: ["x"] * 20_000}
    want |= {(600, 60), (601, 50), (601, 52)}
    texts = [spark.createDataFrame([(k, " ".join(w)) for k, w in side.items()], "doc_id long, text string") for side in (docs, items)]
    found = decontamination.find_overlaps(texts[0], texts[1].withColumnRenamed("doc_id", "item_id")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want
    assert {(r["at_word"], r["n_words"]) for r in found if r["doc_id"] == 600} == {(-5000, 10_000)}


@pytest.mark.parametrize("drop", [simhash.drop_near_duplicates, lambda d: decontamination.drop_contaminated(d, d.limit(1).selectExpr("1L as item_id", "text"))])
def test_rows_are_found_again_when_files_are_split_otherwise(spark, drop, tmp_path):
    path, setting = str(tmp_path / "d"), "spark.sql.files.maxPartitionBytes"
    spark.createDataFrame([(i, prose(i % 300, 40)) for i in range(600)], "doc_id long, text string").repartition(7).write.parquet(path)
    kept = drop(spark.read.parquet(path))
    want = sorted(r["doc_id"] for r in kept.collect())
    # The result's own scan is planned with other splits than the scans that found the rows.
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2000")
    try:
        assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == want and 0 < len(want) < 600
    finally:
        spark.conf.set(setting, before)


def test_seeds_survive_any_two_substitutions_among_thirteen_words():
    placed = [{o + at for o in seed} for seed in decontamination.SEEDS for at in range(13 - seed[-1])]
    assert all(any(not p & set(two) for p in placed) for two in combinations(range(13), 2))


def test_pipeline_keeps_clean_documents_and_their_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    encoded = corpus_pipeline.run(spark, folder)
    row = encoded.select("restored", "n_tokens", "token_ids").orderBy("doc_id").first()
    assert row["restored"] and row["n_tokens"] == len(row["token_ids"])
    assert 0 < encoded.count() < docs.count()
