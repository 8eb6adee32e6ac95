"""Clean texts line by line, then reject those that lost too much.

Each line is judged by its punctuation (does it hold a part of a sentence, does
it shout), as navigation (a row of menu entries) and as boilerplate (licence,
cookie and rights notices). Failing lines go. A text is rejected if too much of it
went, if it is very short or if it repeats itself. Everything is built-in SQL
functions on whole texts; no rows are exchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of a text's characters that the line rules may remove.
MAX_REMOVED = 0.5
MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
SENTENCE_MARK = "[.!?:;…。！？؟।]"
#: Characters from which on a line may be one of a wrapped paragraph.
WRAPPED = 40

#: Openings of notices that sites add to every page.
BOILERPLATE = (
    "(?i)^\\s*(all rights reserved|copyright|licensed under|released under|terms of (use|service)|privacy policy"
    "|this (site|website) uses cookies|accept (all )?cookies|sign up for|subscribe to|click here|share this)"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def words_of(text: Column) -> Column:
    """Words between ASCII blanks."""
    for c in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def line_fails(line: Column, before: Column, after: Column) -> Column:
    """Whether a line is no running text; lines without a word never fail.

    In prose with hard line breaks a sentence may begin above a line and end below it. So the marks of a
    sentence may also stand in the line ``before`` or ``after``, if that one is as long as a line of prose.
    """
    blanks = _count(line, " ") + 1
    marks = F.length(line) - F.length(_without(line, SYMBOLS))
    beside = lambda x: (F.length(line) >= WRAPPED) & (F.length(x) >= WRAPPED) & x.rlike(SENTENCE_MARK)
    has_mark = line.rlike(SENTENCE_MARK) | beside(before) | beside(after)
    shouting = _count(line, "!!") * 5 >= blanks
    navigation = (marks >= 3) & (marks * 5 >= blanks)
    return ((blanks >= 5) & ~has_mark) | shouting | navigation | line.rlike(BOILERPLATE)


def passing_lines(lines: Column) -> Column:
    """Those of a text's lines that are running text."""
    return _let(lines, lambda whole: F.filter(whole, lambda x, i: ~line_fails(x, F.coalesce(F.get(whole, i - 1), F.lit("")), F.coalesce(F.get(whole, i + 1), F.lit("")))))


def _repeated_words(words: Column) -> Column:
    """Words inside runs of three that stand twice or more in the text."""

    def covered(runs: Column) -> Column:
        # (hash, place) in order: equal hashes become neighbours.
        pairs = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda p: F.transform(
            F.filter(F.transform(p, lambda x, i: F.struct(x["i"].alias("i"), ((x["h"] == F.get(p, i - 1)["h"]) | (x["h"] == F.get(p, i + 1)["h"])).alias("twice"))), lambda x: x["twice"]),
            lambda x: x["i"],
        )
        # Each run adds its three words, less those that the next run has too.
        total = lambda places: F.aggregate(
            F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda a, x: a + x
        )
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(_let(_let(pairs, again), lambda places: _let(F.sort_array(places), total)))

    runs = lambda w: F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    return _let(_let(words, runs), covered)


def with_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``clean_text`` and the figures behind the verdict ``kept``; existing columns of these names are replaced.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words, base_failed (too short or mostly repetition) and removed_share. ``clean_text``
    has the lines that pass. A null or empty text has no words and isn't kept.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    lines = F.split(value, "\n")
    filled = F.filter(lines, lambda x: x.rlike("[^ \\t-\\r]"))
    out = df.withColumns({
        "_words": words_of(value),
        "n_symbols": (F.length(value) - F.length(_without(value, SYMBOLS))).cast("long"),
        "n_dup_lines": _let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "clean_text": F.array_join(passing_lines(lines), "\n"),
    })
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "removed_share": F.when(F.length(value) > 0, 1 - F.length("clean_text") / F.length(value)).otherwise(0.0),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("removed_share") <= MAX_REMOVED)).drop("_words")


def quality_report(documents: DataFrame) -> DataFrame:
    """Per document: its figures and whether it is kept."""
    return with_quality(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share"
    )
