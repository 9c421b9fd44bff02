"""The main text of web pages, found with wrappers learned from pages of the same host.

A wrapper is a regular expression without alternatives over a page's tags and texts. The pages of a host are
aligned one after the other: texts that differ become slots, tags that only some pages have become
optional, and neighbouring equal stretches become a repeated group. The smallest part of the wrapper that
holds all slots is where the host keeps its articles. Wrappers of parts of a host merge like pages do, so each
task sends one small wrapper for a host, however many pages it has.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from os.path import commonprefix
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|noscript|iframe|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>",
    re.S | re.I,
)
CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
CONTAINERS = set("html body main article section div center table tbody tr td".split())
ASIDE = set("head nav header footer aside form menu dialog button select".split())
ASIDE_WORD = (
    "(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|nav(?:bar|igation)?|menu|sidebar|breadcrumbs?|footer|masthead|cookies?|consent"
    "|notices?|alert|popup|modal|comments?|replies|disqus|share|social|related|newsletter|subscribe|login|search)"
)
# A whole name: "cookie-notice" and "ad-2" are asides, "has-sidebar" and "no-comments" describe what is around them.
ASIDE_NAME = re.compile(rf"{ASIDE_WORD}(?:[-_](?:{ASIDE_WORD}|[0-9]+))*", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEAD_PARTS = set("base head link meta title".split())
TABLE_PARTS = set("table caption colgroup thead tbody tfoot tr td th".split())
CELLS = {"table", "caption", "td", "th"}
ENDS_PARAGRAPH = set(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li"
    " main menu nav ol p pre search section summary table ul".split()
)
# What a start tag closes by implication, and the elements that keep what is around them open.
IMPLIED_ENDS = {
    "li": ({"li"}, CELLS | {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, CELLS | {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"table"})),
    "tr": ({"tr", "td", "th", "caption", "colgroup"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (TABLE_PARTS - {"table"}, {"table"})),
}
LONGEST_GROUP = 8

# An item of a wrapper: [key, checksum of a text that all pages share or None, characters outside lists of links, optional, items of a repeated group or None]
Item = list


def _innermost(stack: list[str], tags: set[str], stops: set[str]) -> int:
    """The place of the innermost open element among ``tags`` that no element of ``stops`` shields, or the stack's length."""
    for at in range(len(stack) - 1, -1, -1):
        if stack[at] in tags:
            return at
        if stack[at] in stops:
            break
    return len(stack)


def page_parts(page: str | None, asides: bool = False) -> Iterator[tuple[str, str]]:
    """A page without its menus, notices, forms and the like (unless ``asides``): ``("text", ...)``, ``("link", ...)``
    for a link's text in a list, ``("open", label)`` and ``("close", tag)`` of containers, and ``("block", tag)``
    where another block begins or ends.

    Elements end as in HTML: at their end tag, with the element around them, or where another start tag implies it.
    """
    page, at, link = page or "", 0, False
    stack: list[str] = []
    opened: Counter = Counter()
    skipped = -1  # the place in the stack of the element that is being left out
    for m in MARKUP.finditer(page):
        if skipped < 0 and m.start() > at:
            yield "link" if link and opened["li"] else "text", page[at : m.start()]
        at = m.end()
        tag, closing = (m[3] or "").lower(), bool(m[2])
        if not tag or tag in INLINE:
            link = not closing if tag == "a" else link
            continue
        ends = []
        if closing:
            if opened[tag] and tag not in ("html", "body"):
                ends.append(({tag}, {"table"} if tag in TABLE_PARTS else CELLS | {"ul", "ol"} if tag == "li" else CELLS))
        else:
            if opened["head"] and tag not in HEAD_PARTS:
                ends.append(({"head"}, set()))
            if opened["p"] and tag in ENDS_PARAGRAPH:
                ends.append(({"p"}, CELLS | {"button"}))
            if tag in IMPLIED_ENDS:
                ends.append(IMPLIED_ENDS[tag])
        for tags, stops in ends:
            while (place := _innermost(stack, tags, stops)) < len(stack):
                while len(stack) > place:
                    ended = stack.pop()
                    opened[ended] -= 1
                    if skipped < 0:
                        yield "close" if ended in CONTAINERS else "block", ended
                    elif len(stack) == skipped:
                        skipped = -1
                if closing:
                    break
        link = link and tag != "li"
        if closing or tag in VOID:
            if skipped < 0:
                yield "block", tag
            continue
        if skipped < 0:
            names = " ".join(x.strip("\"'") for x in CLASS.findall(m[4])).split() if m[4] else []
            aside = tag == "head" or not asides and (tag in ASIDE or tag not in ("html", "body") and any(map(ASIDE_NAME.fullmatch, names)))
            if aside and not m[4].endswith("/"):
                skipped = len(stack)
            if skipped < 0 and tag in CONTAINERS:
                yield "open", ".".join([tag, *(re.sub(r"\d+", "0", x) for x in names)])
            else:
                yield "block", tag
        stack.append(tag)
        opened[tag] += 1
    if skipped < 0 and at < len(page):
        yield "text", page[at:]


def page_wrapper(page: str | None) -> list[Item]:
    """The wrapper of a single page: every text is still the same on all its pages."""
    items: list[Item] = []
    for kind, value in page_parts(page):
        if kind in ("text", "link"):
            value = value.strip()
            size = len(value) if kind == "text" else 0
            if value and items and items[-1][0] == "#":
                items[-1][1:3] = crc32(value.encode("utf-8", "replace"), items[-1][1]), items[-1][2] + size
            elif value:
                items.append(["#", crc32(value.encode("utf-8", "replace")), size, False, None])
        elif kind != "block" or not items or items[-1][0] != value:
            items.append([{"open": "<", "close": "/", "block": ""}[kind] + value, None, 0, False, None])
    return fold(items)


def _balanced(items: list[Item]) -> bool:
    depth = 0
    for key, *_ in items:
        depth += (key[0] == "<") - (key[0] == "/")
        if depth < 0:
            return False
    return not depth


def _merged(a: Item, b: Item) -> Item:
    """Two items with the same key: a text that differs becomes a slot."""
    body = [_merged(x, y) for x, y in zip(a[4], b[4])] if a[4] else None
    return [a[0], a[1] if a[1] == b[1] else None, a[2] + b[2], a[3] or b[3], body]


def fold(items: list[Item]) -> list[Item]:
    """Turn neighbouring stretches with the same keys into one repeated group."""
    out: list[Item] = []
    for item in items:
        out.append(item)
        for n in range(2, LONGEST_GROUP + 1):
            keys = [x[0] for x in out[-n:]]
            before = out[-n - 1] if len(out) > n else None
            if before and before[4] and [x[0] for x in before[4]] == keys:
                group, cut = before, n + 1
            elif len(out) >= 2 * n and [x[0] for x in out[-2 * n : -n]] == keys and _balanced(out[-n:]):
                group, cut = ["(" + " ".join(keys) + ")+", None, 0, False, out[-2 * n : -n]], 2 * n
            else:
                continue
            group = [*group[:4], [_merged(a, b) for a, b in zip(group[4], out[-n:])]]
            out[-cut:] = [group]
            break
    return out


def align(a: list[Item], b: list[Item]) -> list[Item]:
    """The wrapper that matches what either wrapper matches; what only one has becomes optional."""
    left, right = [x[0] for x in a], [x[0] for x in b]
    if left == right:
        return [_merged(x, y) for x, y in zip(a, b)]
    out = []
    for same, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if same == "equal":
            out += [_merged(x, y) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [[*x[:3], True, x[4]] for x in a[i:j] + b[k:m]]
    return fold(out)


def main_region(wrapper: list[Item]) -> list[str]:
    """Labels of the nested containers down to the smallest one that holds all of the articles' texts.

    These are the texts that differ between pages or that only some pages have; lists of links aren't among
    them. If all pages share all their texts, as a single page does, all texts count.
    """
    for shared in (False, True):
        found: list[list[str]] = []
        path: list[str] = []

        def walk(items: list[Item], optional: bool) -> None:
            for key, checksum, n, missing, body in items:
                if body:
                    walk(body, optional or missing)
                elif key[0] == "<":
                    path.append(key[1:])
                elif key[0] == "/":
                    if path:
                        path.pop()
                elif n and (shared or checksum is None or optional or missing):
                    found.append(path.copy())

        walk(wrapper, False)
        if found:
            return commonprefix(found)
    return []


def main_text(page: str | None, region: list[str] | None) -> str:
    """The texts inside ``region``, with character references decoded and white space made single blanks.

    A page that lacks the region gives all its texts outside menus, notices and the like, and one that has
    no text outside these gives all its texts.
    """
    region, path, inside, everything = region or [], [], [], []
    for kind, value in page_parts(page):
        if kind == "open":
            path.append(value)
        elif kind == "close" and path:
            path.pop()
        piece = entities.unescape(value) if kind in ("text", "link") else " "
        everything.append(piece)
        if path[: len(region)] == region:
            inside.append(piece)
    found = " ".join("".join(inside).split()) or " ".join("".join(everything).split())
    return found or " ".join("".join(entities.unescape(v) if k in ("text", "link") else " " for k, v in page_parts(page, asides=True)).split())


def learn_wrappers(pages: DataFrame, html: str = "html") -> DataFrame:
    """One wrapper, as JSON, for each value of column ``host``, from all its pages."""

    def in_task(batches):
        for batch in batches:
            found: dict[str, list[Item]] = {}
            for host, page in zip(batch["host"], batch["html"]):
                wrapper = page_wrapper(page)
                found[host] = align(found[host], wrapper) if host in found else wrapper
            yield pd.DataFrame({"host": list(found), "wrapper": [json.dumps(w) for w in found.values()]})

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole: list[Item] | None = None
        for text in sorted(rows["wrapper"]):
            whole = json.loads(text) if whole is None else align(whole, json.loads(text))
        return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [json.dumps(whole)]})

    schema = "host string, wrapper string"
    partial = pages.select("host", F.col(html).alias("html")).mapInPandas(in_task, schema)
    # Two levels, so that a host whose pages fill very many tasks isn't merged by a single one.
    return partial.groupBy("host", F.crc32("wrapper") % 32).applyInPandas(merge, schema).groupBy("host").applyInPandas(merge, schema)


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``main_text`` to each page, replacing a column of that name; all other columns stay.

    Pages without a host in their address share one wrapper. A null or empty page has an empty text.
    """

    @F.pandas_udf("array<string>")
    def region(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: main_region(json.loads(w)))

    @F.pandas_udf("string")
    def text(documents: pd.Series, regions: pd.Series) -> pd.Series:
        return pd.Series([main_text(d, None if r is None else list(r)) for d, r in zip(documents, regions)], dtype=object)

    host = F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    wrappers = learn_wrappers(pages.select(host.alias("host"), html), html)
    regions = wrappers.select(F.col("host").alias("__host"), region("wrapper").alias("__region"))
    joined = pages.withColumn("__host", host).join(regions, "__host", "left")
    return joined.withColumn("main_text", text(html, "__region")).drop("__host", "__region")
