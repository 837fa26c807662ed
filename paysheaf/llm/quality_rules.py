"""Line-first cleaning of web text, in DataFrame functions only.

Every line is judged on its own: a line that is cut off without punctuation, is
a menu, or is site boilerplate goes.  A document that loses too much of its text
this way, is too short or repeats itself is rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Phrases of site furniture rather than of articles, in lower case.
BOILERPLATE = [
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "lorem ipsum", "privacy policy", "sign up for our newsletter", "skip to content", "terms of use",
]


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_in(text: Column) -> Column:
    return F.filter(F.split(text, WHITE), lambda word: word != "")


def run_hashes(words: Column) -> Column:
    """A hash of each run of ``WINDOW`` = 8 words, built from those of runs half as long."""

    def doubled(hashes: Column, length: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + length)))

    singles = F.transform(words, lambda word: F.xxhash64(word))
    eights = with_value(
        singles, lambda h1: with_value(doubled(h1, 1), lambda h2: with_value(doubled(h2, 2), lambda h4: doubled(h4, 4)))
    )
    return F.slice(eights, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of ``WINDOW`` words found twice or more in the text.

    Runs are compared by hash.  Only texts with a repeated run pay for sorting
    their hashes; the runs' starts, in order, then give the words they cover.
    """

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return with_value(placed, lambda p: with_value(twins(p), width))

    def twins(placed: Column) -> Column:
        found = F.filter(
            placed,
            lambda x, k: (F.coalesce(F.get(placed, k + 1)["h"] == x["h"], F.lit(False)))
            | (F.when(k > 0, F.get(placed, F.greatest(k - 1, F.lit(0)))["h"] == x["h"]).otherwise(F.lit(False))),
        )
        return F.array_sort(F.transform(found, lambda x: x["i"]))

    def width(places: Column) -> Column:
        gaps = F.transform(
            places, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - i, F.lit(WINDOW)))
        )
        return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)

    return with_value(
        run_hashes(words),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("bigint")).otherwise(
            covered(hashes)
        ),
    )


def good_line(line: Column) -> Column:
    """Whether a line reads as text: it ends in punctuation or is long, and is no menu or boilerplate."""
    long = F.length(line) >= 200
    ended = long | F.regexp_like(F.right(line, F.lit(4)), F.lit(r"[\p{P}\p{S}]\s*$"))
    ornaments = F.regexp_count(line, F.lit(r"[|>»•·#*$%&<!]"))
    lowered = F.lower(line)
    furniture = lowered.contains(BOILERPLATE[0])
    for phrase in BOILERPLATE[1:]:
        furniture = furniture | lowered.contains(phrase)
    return ended & (ornaments * 15 <= F.length(line)) & (long | ~furniture)


def judge_quality(
    docs: DataFrame, least_words: int = 20, most_repeated: int = 30, least_left: float = 0.5
) -> DataFrame:
    """``docs`` with the counts, the cleaned text and the verdict of every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``clean_text`` (the lines that passed)
    and ``kept``.  A document fails with fewer than ``least_words`` words, with
    over ``most_repeated`` percent of them in repeated runs, or if less than the
    share ``least_left`` of its characters is left.  A missing text has no words
    and fails.  Columns of ``docs`` with one of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    judged = with_value(
        lines,
        lambda found: F.struct(
            (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("n_dup_lines"),
            F.array_join(F.filter(found, good_line), "\n").alias("clean_text"),
        ),
    )
    counts = with_value(
        words_in(text),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("bigint"), lambda total, word: total + F.length(word)).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        ),
    )
    counted = (
        docs.withColumn("_counts", counts)
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"))
        .withColumn("_lines", judged)
        .withColumns({name: F.col(f"_lines.{name}") for name in ("n_dup_lines", "clean_text")})
        .withColumns({name: F.col(f"_counts.{name}") for name in ("n_words", "word_chars", "n_repeat_words")})
        .drop("_counts", "_lines")
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    left = F.length("clean_text") >= least_left * F.length(F.trim(text))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)


def quality_report(docs: DataFrame) -> DataFrame:
    """The counts and verdict of ``judge_quality``, without texts."""
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").cast("bigint").alias("clean_chars"),
    )
