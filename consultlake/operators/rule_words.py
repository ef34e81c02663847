"""Words that could become agency rules, found in the tags of listings that no rule covers.

A rule word counts wherever a listing's tags contain it, also inside another word. To find these listings
without pairing every word with every listing, both are cut into grams of up to three characters. A word is
looked up by the one of its grams that the fewest tags contain, and only what is found is compared in full.

All joins are merge joins: Spark takes the size of exploded grams for that of the small, well compressed table of
tags, and would gather them on one machine to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consultlake.plans.presets import DEFAULT_AGENCY

GRAM = 3


def _grams(text: Column, size: int) -> Column:
    """All pieces of ``size`` characters of ``text``, overlapping ones included."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))"), F.lit(1))


def containing(words: DataFrame, texts: DataFrame) -> DataFrame:
    """(word, text_id) of every distinct ``word`` and each text that contains it; ``texts`` has ``text_id``, ``text``."""
    pieces = F.array_distinct(F.concat(*[_grams(F.col("text"), n) for n in range(1, GRAM + 1)]))
    grams = texts.select("text_id", F.explode(pieces).alias("gram"))
    length = F.char_length("word")
    own = F.when(length >= GRAM, _grams(F.col("word"), GRAM)).otherwise(F.array("word"))
    frequency = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    rarest = (words.select("word", F.explode(F.array_distinct(own)).alias("gram")).join(frequency.hint("merge"), "gram")
              .groupBy("word").agg(F.min(F.struct("n", "gram"))["gram"].alias("gram")))
    return (rarest.join(grams.hint("merge"), "gram").join(texts.hint("merge"), "text_id")
            .where(F.col("text").contains(F.col("word"))).select("word", "text_id"))


def rule_word_candidates(projects: DataFrame, default: str = DEFAULT_AGENCY) -> DataFrame:
    """One row per tag word of listings with the default agency, with what listings that have it are attributed to.

    ``projects`` has ``tags`` (joined by commas) and ``agency``. Returns ``word``, the numbers of ``unattributed`` and
    ``attributed`` listings that contain it, the most frequent ``agency`` of the attributed ones (ties to the smallest)
    and its ``agency_listings``; null and 0 where there are none. Case doesn't matter.
    """
    # Listings with equal tags and agency are one row from here on.
    groups = (projects.where(F.col("tags") != "").groupBy(F.lower("tags").alias("text"), "agency")
              .agg(F.count(F.lit(1)).alias("n")))
    texts = groups.select("text").distinct().select(F.sha2("text", 256).alias("text_id"), "text")
    words = (groups.where(F.col("agency") == default).select(F.explode(F.split("text", ",")).alias("word"))
             .select(F.trim("word").alias("word")).where(F.col("word") != "").distinct())
    sizes = groups.select(F.sha2("text", 256).alias("text_id"), "agency", "n")
    counted = (containing(words, texts).join(sizes.hint("merge"), "text_id")
               .groupBy("word", "agency").agg(F.sum("n").alias("n")))
    other = F.col("agency") != default
    top = F.min(F.when(other, F.struct(F.negative("n").alias("rank"), "agency")))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return (counted.groupBy("word").agg(total(~other).alias("unattributed"), total(other).alias("attributed"), top.alias("top"))
            .select("word", "unattributed", "attributed", F.col("top.agency").alias("agency"),
                    F.coalesce(F.negative("top.rank"), F.lit(0)).cast("bigint").alias("agency_listings")))
