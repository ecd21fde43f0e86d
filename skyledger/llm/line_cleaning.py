"""Line-first cleaning of texts, in built-in functions only.

Each line is judged by itself (punctuation, navigation, boilerplate), failing
lines are taken out, and a document that loses too much of its text is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import WORD, filled, let, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 50

# Running text has sentence marks, though its last line may be cut off before one; shorter lines (headings, list items) need none.
SENTENCE_MARK = r"[.!?:;,…।॥۔؟،؛።։](?![\p{L}\p{N}])|[。！？，、]"
HEADING_CHARS = 80
# Letters without case. Many of their scripts, such as Thai, are written without sentence marks.
UNCASED = r"\p{Lo}"
# More than one mark, and over one in twenty characters, is noise.
MARKS = r"[#*$%&|<>^~{}!?]"
MARK_SHARE = 20
# Phrases, in lower case, of lines that lead around a site ...
NAVIGATION = ["skip to content", "skip to main content", "back to top", "read more", "next page", "previous page", "log in", "sign in", "sign up", "share this", "print this page", "site map"]
# ... and of lines that sites and licences repeat.
BOILERPLATE = ["all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "uses cookies", "use cookies", "licensed under", "released under the", "lorem ipsum", "enable javascript", "subscribe to our", "copyright ©"]
PHRASE = r"(?<![\p{L}\p{N}])(?:" + "|".join(NAVIGATION + BOILERPLATE) + r")(?![\p{L}\p{N}])"
# A notice is a sentence or two. A longer line that mentions such a phrase is a paragraph.
NOTICE_CHARS = 160


def may_have_phrase(text: Column) -> Column:
    """Whether a text in lower case holds the letters of a phrase, perhaps inside other words."""
    return reduce(lambda a, b: a | b, [text.contains(p) for p in NAVIGATION + BOILERPLATE])


def is_notice(line: Column) -> Column:
    """Whether a line in lower case is there for a phrase: it holds one, and is short or mostly phrases."""
    rest = F.length(F.regexp_replace(line, PHRASE, ""))
    return line.rlike(PHRASE) & ((F.length(line) < NOTICE_CHARS) | (2 * rest < F.length(line)))


def well_formed(line: Column) -> Column:
    """The punctuation rules: the line has sentence marks unless it is short or its script may lack them, and other marks are few."""
    marks = F.regexp_count(line, F.lit(MARKS))
    unmarked = (F.length(line) < HEADING_CHARS) | (3 * F.regexp_count(line, F.lit(UNCASED)) > F.length(line))
    return (line.rlike(SENTENCE_MARK) | unmarked) & ((marks <= 1) | (marks * MARK_SHARE <= F.length(line)))


def passing_lines(text: Column, low: Column) -> Column:
    """The lines of a text (low: the same in lower case) that stay. A line without words always does.

    Few documents may hold a listed phrase; only their lines are searched for it.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(WORD) | well_formed(line))
    return F.when(may_have_phrase(low), F.filter(lines, lambda line: ~let(F.lower(line), is_notice))).otherwise(lines)


def word_windows(tokens: Column) -> Column:
    """A 64-bit hash of each window of three words, by its first word's place."""
    codes = F.transform(tokens, lambda w: F.xxhash64(w))

    def joined(c: Column) -> Column:
        n = F.greatest(F.size(c) - 2, F.lit(0))
        pairs = F.zip_with(F.slice(c, 1, n), F.slice(c, 2, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(c, 3, n), lambda ab, x: F.xxhash64(ab, x))

    return let(codes, joined)


def repeated_words(windows: Column) -> Column:
    """How many words lie in a window that occurs twice or more in the text.

    Sorting (hash, place) puts equal windows side by side, so a text of n words takes n log n steps.
    """
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    again = let(ordered, lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))
    places = F.sort_array(F.transform(again, lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(
        places, start, lambda seen, i: F.struct((i + 3).alias("end"), (seen["n"] + i + 3 - F.greatest(i, seen["end"])).alias("n")), lambda seen: seen["n"]
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(covered)


def clean_lines(docs: DataFrame, text_col: str = "text", max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """Judge every document; nothing is shuffled and no row is dropped.

    Returns `row` (the input row as a struct), `cleaned` (the text without its failing lines), the
    counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and `base_failed` and
    `kept`. A null text has no words and is rejected, as is an empty one.
    """
    text = filled(F.col("row")[text_col])
    split = docs.select(F.struct("*").alias("row")).select("row", words(text).alias("tokens"), F.lower(text).alias("low"), F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    parts = split.select("*", word_windows(F.col("tokens")).alias("windows"), F.array_join(passing_lines(text, F.col("low")), "\n").alias("cleaned"))
    counted = parts.select(
        "row",
        "cleaned",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = 100 * (F.octet_length(text) - F.octet_length("cleaned")).cast("long") > max_lost_percent * F.octet_length(text)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~lost)
