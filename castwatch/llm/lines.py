"""Line-first cleaning: rules judge each line, failing lines go, and a document that loses too much text is rejected.

All of it is built from Spark SQL functions on one row at a time, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK = r"[\x20\x09-\x0D]"
MARK = r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]"
SEPARATOR = r"[|»«›·•>]"
BOILERPLATE = (
    r"(?i)all rights reserved|\bcookies?\b|privacy policy|terms of (?:use|service)|licen[sc]ed under|\bcopyright\b"
    r"|subscribe to|sign up for|enable javascript|click here|lorem ipsum"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+"))


def _count(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` match a one-character ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the array has twice or more, the first one included.

    Each window becomes one number: its hash, cut to leave room for its place. Sorting brings equal windows
    together. With n words 64 - log2(n) bits of the hash are left, so a miscount is as good as excluded.
    """

    def count(w: Column) -> Column:
        bits = F.length(F.bin(F.size(w))).cast("int")
        places = F.sequence(F.lit(0), F.size(w) - 3)

        def window(i: Column) -> Column:
            hashed = F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
            return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

        def equal_places(codes: Column) -> Column:
            def group(x: Column) -> Column:
                return F.call_function("shiftright", x, bits)

            def place_if_equal(x: Column, j: Column) -> Column:
                near = (group(x) == group(F.get(codes, j + 1))) | (group(x) == group(F.get(codes, j - 1)))
                return F.when(near, x - F.call_function("shiftleft", group(x), bits))

            return F.array_sort(F.array_compact(F.transform(codes, place_if_equal)))

        def covered(p: Column) -> Column:
            return F.aggregate(
                p,
                F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
                lambda s, x: F.struct((s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"), x.alias("last")),
                lambda s: s["n"],
            )

        return _let(_let(F.sort_array(F.transform(places, window)), equal_places), covered)

    return _let(words, lambda w: F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(count(w)))


def text_statistics(text: str) -> Column:
    """A struct of a text's ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    ``word_chars`` counts the words' characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line. Null counts as an empty text.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _count(t, "[#*$%&|<>]").cast("long").alias("n_symbols"),
            _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        )

    return _let(text_words(F.col(text)), of_words)


def line_fails(line: Column) -> Column:
    """Whether a line breaks a rule.

    Punctuation: over three marks for two words, and over four in all. Navigation: at least three separators such as ``|``,
    at one for each four words or more. Boilerplate: a phrase of legal or site notices.
    """
    n = F.size(text_words(line))
    marks, separators = _count(line, MARK), _count(line, SEPARATOR)
    return ((marks > 4) & (2 * marks > 3 * n)) | ((separators >= 3) & (4 * separators >= n)) | line.rlike(BOILERPLATE)


def clean_lines(text: str, most_lost: float = 0.5) -> Column:
    """A struct of the ``text`` without failing lines, the share of characters ``lost`` and whether the document is ``kept``.

    A document is kept if it loses at most ``most_lost`` of its characters. Null counts as an empty text,
    which loses nothing.
    """
    t = F.coalesce(F.col(text), F.lit(""))

    def judged(cleaned: Column) -> Column:
        lost = F.lit(1.0) - F.length(cleaned) / F.greatest(F.length(t), F.lit(1))
        lost = F.when(F.length(t) == 0, 0.0).otherwise(lost)
        return F.struct(cleaned.alias("text"), lost.alias("lost"), (lost <= most_lost).alias("kept"))

    return _let(F.array_join(F.filter(F.split(t, "\n"), lambda x: ~line_fails(x)), "\n"), judged)
