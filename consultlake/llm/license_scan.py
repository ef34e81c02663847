"""License phrases in documents, found by diagonal voting on word pairs.

Every rolling pair of words of a text is joined to the positions of the same pair in the template
phrases. A hit votes for the diagonal (place in the text minus place in the template) on which a whole
phrase would lie. A diagonal with all pairs of its template is an exact occurrence. Votes on
neighbouring diagonals are merged to spans, as a word added or left out moves the rest of a notice to another
diagonal. Spans that hold enough different places of a notice are verified: their words are aligned with the
notice, and the words that differ are counted. Everything runs in built-in functions. Documents are stored with
a key of their row, so a task that runs again can't mix rows up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables

#: Phrases that count only where their words stand consecutively, with their labels.
EXACT_PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: Notices, found also when few of their words differ.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("gnu lesser general public license", "lgpl"),
    ("gnu affero general public license", "agpl"),
    ("mozilla public license version 2 0", "mpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("creative commons attribution noncommercial", "cc-by-nc"),
    ("licensed under cc by nc", "cc-by-nc"),
    ("creative commons attribution sharealike", "cc-by-sa"),
)
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands for the end of a text in the list of its word pairs; no word can hold a line break.
END = "\n"


def _pairs(words: Sequence[str]) -> list[str]:
    return [" ".join(p) for p in zip(words, words[1:])]


def _least_changes(words: Column, template: Column) -> Column:
    """Fewest words to add, leave out or replace that turn some stretch of ``words`` into ``template``.

    One row of the alignment table is kept: for each beginning of the template, the changes that a stretch ending
    at the current word needs. Its last entry is the least number found for the whole template so far.
    """
    length = F.size(template)

    def next_row(row: Column, word: Column) -> Column:
        def entry(new: Column, n: Column) -> Column:
            change = (F.element_at(template, n) != word).cast("int")
            cell = F.least(F.element_at(row, n) + change, F.element_at(row, n + 1) + 1, F.element_at(new, -1) + 1)
            best = F.least(F.element_at(row, -1), F.element_at(new, -1))
            return F.concat(new, F.array(F.when(n <= length, cell).otherwise(best)))
        return F.aggregate(F.sequence(F.lit(1), length + 1), F.array(F.lit(0)), entry)

    return F.element_at(F.aggregate(words, F.concat(F.sequence(F.lit(0), length), F.array(length)), next_row), -1)


def scan_licenses(docs: DataFrame, exact: Sequence[tuple[str, str]] = EXACT_PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, words_per_change: int = 6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its license phrases.

    ``exact`` and ``notices`` are (phrase, label) of two or more lower-case words. A notice may differ by one word (added,
    left out or replaced) for each full ``words_per_change`` of its words; shorter ones must stand word for word.
    Returns the id, ``n_words``, ``n_base`` (places of exact phrases), ``first_word`` and ``last_word`` (their
    smallest and largest start, words counted from 0, else null), ``base_labels`` and ``labels`` (distinct,
    sorted, comma-joined; empty text without any) and ``score`` (1 with an exact phrase, else the largest
    share of unchanged words of a notice that counts, else 0). A null text is an empty one. Repeated rows and null ids
    stay rows of their own.
    """
    phrases = [(p.split(), label, True) for p, label in exact] + [(p.split(), label, False) for p, label in notices]
    if any(len(words) < 2 for words, _, _ in phrases):
        raise ValueError("a phrase needs two words or more")
    changes = [0 if is_exact else len(words) // words_per_change for words, _, is_exact in phrases]
    if any(2 * n >= len(words) - 1 for n, (words, _, _) in zip(changes, phrases)):
        raise ValueError("words_per_change is too small: a notice could lose all its word pairs")
    spark = docs.sparkSession
    pair_rows = [(pair, t, i, len(words) - 1, changes[t], is_exact)
                 for t, (words, _, is_exact) in enumerate(phrases) for i, pair in enumerate(_pairs(words))]
    templates = spark.createDataFrame(
        [*pair_rows, (END, -1, 0, 1, 0, True)],
        "pair string, template int, at int, n_pairs int, changes int, exact boolean")
    phrase_table = spark.createDataFrame([(t, words, label) for t, (words, label, _) in enumerate(phrases)],
                                         "template int, phrase array<string>, label string")

    work = WorkTables(spark, "license-scan")
    stored = work.write("documents", docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                                                 F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    # Lower-casing other letters than A-Z changes no ASCII word, except for the Kelvin sign.
    words_of = F.regexp_extract_all(F.lower(F.replace("text", F.lit("\u212a"), F.lit("\u0138"))), F.lit(WORD), F.lit(0))
    words = stored.select("row", "id", words_of.alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    placed = words.select("row", "id", F.posexplode(F.concat(pairs, F.array(F.lit(END)))).alias("place", "pair"))
    # The templates are an argument of this function: a few words each.
    hashed = templates.withColumn("hash", F.xxhash64("pair")).withColumnRenamed("pair", "same")
    hits = work.write("hits", placed.withColumn("hash", F.xxhash64("pair")).join(F.broadcast(hashed), "hash")
                      .where(F.col("pair") == F.col("same"))
                      .select("row", F.when(F.col("template") < 0, F.col("id")).alias("id"), "template", "at", "n_pairs",
                              "changes", "exact", (F.col("place") - F.col("at")).alias("diagonal")))

    # A bit for each place of the template, so one that is found again and again counts once.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("at", F.lit(64)))
    diagonals = (hits.groupBy("row", "template", "n_pairs", "changes", "exact", "diagonal")
                 .agg(F.count(F.lit(1)).alias("votes"), F.bit_or(bit).alias("places"), F.max("id").alias("id")))
    whole = (diagonals.where(F.col("exact") & (F.col("votes") == F.col("n_pairs")))
             .select("row", "id", "template", F.col("diagonal").alias("start"), F.lit(1.0).alias("share")))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.greatest("changes", F.lit(1)), F.lit(True))
    # Each change costs two pairs at most.
    spans = (diagonals.where(~F.col("exact")).withColumn("span", F.sum(apart.cast("int")).over(order))
             .groupBy("row", "template", "n_pairs", "changes", "span")
             .agg(F.bit_or("places").alias("places"), F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
             .where(F.bit_count("places") >= F.least("n_pairs", F.lit(64)) - 2 * F.col("changes")))
    spans = work.write("spans", spans.select("row", "template", "changes", "low", "high"))
    length = F.size("phrase")
    begin = F.greatest(F.col("low") - F.col("changes"), F.lit(0))
    stretch = F.slice("words", begin + 1, F.col("high") + length + F.col("changes") - begin)
    # Words are taken apart once for each document with a span, not for each span.
    read = stored.join(spans.select("row").distinct(), "row", "left_semi").select("row", words_of.alias("words"))
    verified = (spans.join(F.broadcast(phrase_table), "template").join(read, "row")
                .select("row", "template", "changes", length.alias("length"), "phrase", stretch.alias("stretch"))
                .withColumn("found", _least_changes(F.col("stretch"), F.col("phrase")))
                .where(F.col("found") <= F.col("changes"))
                .select("row", "template", (1 - F.col("found") / F.col("length")).alias("share")))
    found = (whole.withColumn("base", F.col("template") >= 0)
             .unionByName(verified.withColumn("base", F.lit(False)), allowMissingColumns=True)
             .join(F.broadcast(phrase_table.select("template", "label")), "template", "left"))
    is_end, base = F.col("template") < 0, F.col("base")
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy("row").agg(
        F.max("id").alias("id"),
        F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(~is_end).alias("labels"),
        F.coalesce(F.max(F.when(~is_end, F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_col)
