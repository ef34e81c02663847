"""Spelling variants of the words of a corpus, found with an index of variable-length grams.

The dictionary holds the starts and ends of words as grams of many lengths, with the number of words that have each.
A word is taken apart into two grams where their lists are shortest. One changed letter can affect only one of the two,
so a word one letter away has the other, and only these two lists are merged. What meets there is verified by its
edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables

LETTERS = "[A-Za-zÀ-ÿ]+"
HELD_WORDS = 100_000  # distinct words that a task counts before it passes them on
REACH = 8  # a word is cut where its two parts differ by no more letters than this
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(texts: DataFrame, text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """Occurrences ``n`` of each ``word``: the matches of ``pattern`` in whole texts with A to Z in lower case."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        find, totals = re.compile(pattern).findall, Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": [w.translate(_LOWER) for w in totals], "n": list(totals.values())})

        for frame in frames:
            for text in frame["text"]:
                totals.update(find(text))
                if len(totals) > HELD_WORDS:
                    yield counted()
                    totals.clear()
        if totals:
            yield counted()

    whole = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return whole.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _grams(size: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """Hashes of the first ``start`` and the last ``end`` letters of ``word``, as grams of words of length ``size``."""
    # Equal hashes of different grams only add words to verify.
    return F.array(F.xxhash64(size, F.lit("start"), F.left("word", start)), F.xxhash64(size, F.lit("end"), F.right("word", end)))


def _entries(words: DataFrame) -> DataFrame:
    """The index: a row for each gram that a word of the same length, or one letter longer, may be taken apart into."""
    size = F.col("size")
    lengths = F.sequence(F.greatest(F.lit(1), F.ceil((size - REACH) / 2)), F.least(size, F.floor((size + 1 + REACH) / 2)))
    return (words.withColumn("length", F.explode(lengths))
            .select("word", "odd", F.explode(_grams(size, F.col("length"), F.col("length"))).alias("gram")))


def _cuts(words: DataFrame, entries: DataFrame) -> DataFrame:
    """Words with the ``cut`` into a start and an end that the fewest words of the same length share."""
    lists = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    size, cut = F.col("size"), F.col("cut")
    cuts = F.sequence(F.greatest(F.lit(1), F.ceil((size - REACH) / 2)), F.least(size - 1, F.floor((size + REACH) / 2)))
    parts = words.withColumn("cut", F.explode(cuts)).select("word", "cut", F.explode(_grams(size, cut, size - cut)).alias("gram"))
    # Spark takes the size of exploded words for that of the words and would broadcast them.
    costs = parts.join(lists.hint("merge"), "gram").repartition("word").groupBy("word", "cut").agg(F.sum("n").alias("n"))
    return costs.groupBy("word").agg(F.min(F.struct("n", "cut"))["cut"].alias("cut"))


def _one_letter_apart(a: F.Column, b: F.Column) -> F.Column:
    """True if ``b`` is ``a`` with one letter replaced or, where it is one letter longer, inserted."""
    # Edit distances take time with the square of the length, so long words are compared behind their common start.
    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(31))])
    start = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (step <= F.length(a) - n) & (F.substring(a, F.lit(1), n + step) == F.substring(b, F.lit(1), n + step)), n + step).otherwise(n))
    rest = lambda word, skipped: F.substring(word, start + 1 + skipped, F.length(word))
    same = rest(a, F.length(a) - F.length(b) + 1) == rest(b, F.lit(1))
    return F.when(F.length(a) <= 64, F.levenshtein(a, b, 1) == 1).otherwise((a != b) & same)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of ``words`` that differ by exactly one inserted, deleted or replaced letter, each pair once."""
    # Words one change apart have at most two letters that one of them has an even and the other an odd number of times.
    odd = F.expr("aggregate(split(word, ''), 0L, (m, c) -> m ^ shiftleft(1L, ascii(c) % 64))")
    words = words.select("word", F.length("word").alias("size"), odd.alias("odd"))
    entries = _entries(words)
    # Pairs are found from their longer word.
    size, cut = F.length("word"), F.col("cut")
    lists = F.concat(_grams(size, cut, size - cut), _grams(size - 1, cut, size - cut))
    probes = _cuts(words, entries).select(F.col("word").alias("b"), odd.alias("odd_b"), F.explode(lists).alias("gram"))
    alike = F.bit_count(F.col("odd").bitwiseXOR(F.col("odd_b"))) <= 2
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return (entries.withColumnRenamed("word", "a").join(probes.hint("merge"), "gram").where(alike & once & _one_letter_apart(F.col("a"), F.col("b")))
            .select("a", "b").distinct())


def group_spellings(texts: DataFrame, min_length: int = 5, min_count: int = 3, ratio: float = 2.0,
                    text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """Lead each word of the texts to the frequent word that it is probably a misspelling of.

    Words are the matches of ``pattern`` with A to Z in lower case that have at least ``min_length`` letters and occur
    at least ``min_count`` times. Returns one row per ``word``: its occurrences ``n``; ``n_near``, the number of
    words one inserted, deleted or replaced letter away; ``form``, the most frequent of those if it occurs at least
    ``ratio`` times as often (of equally frequent ones the first in code-point order), else null; ``form_n``, its
    occurrences; and ``root``, where forms lead in the end, the word itself if it has none.
    A null text has no words. An empty table gives an empty result; repeated rows count again, other columns are ignored.
    """
    if min_length < 2 or ratio <= 1:
        raise ValueError("words need two letters or more, and a form must be more frequent than its variants")
    work = WorkTables(texts.sparkSession, "spelling-variants")
    counts = count_words(texts, text_col, pattern)
    words = work.write("words", counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)))
    pairs = work.write("pairs", near_words(words))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = (both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    leads = F.coalesce(F.col("form_n") >= ratio * F.col("n"), F.lit(False))
    found = work.write("forms", words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")))
    return found.join(_roots(work, found), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(work: WorkTables, forms: DataFrame) -> DataFrame:
    """The word at the end of each chain of forms. Frequencies rise along a chain, so none is a circle."""
    now, step = work.write("roots-0", forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))), 0
    while True:  # each step doubles the length of the chains followed
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not now.join(onward, "root", "left_semi").limit(1).count():
            return now
        step += 1
        now = work.write(f"roots-{step}", now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
