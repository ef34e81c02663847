"""Conversations in reply order, with quoted text replaced by links to what it quotes.

Messages quote others by lines that begin with ``>``, one more for each level. Successive lines of one level form
a passage. Its short word sequences are hashed and looked up among those that earlier messages of the
conversation wrote themselves, so a quote is also found when it was wrapped anew or holds only part of a line.
Passages that are found are left out of the text; other lines that begin with ``>``, such as code, stay.

A conversation of usual length is searched by one task, in the order of its turns. The sequences of longer ones are
dealt to all tasks.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from consultlake.llm.frames import WorkTables, number_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUOTE = re.compile(r"(?:[ \t]*>)+")
LINE_END = re.compile(r"\r?\n")
#: Words in a sequence that is looked up. Shorter passages are looked up whole, among whole lines and passages.
SEQUENCE = 4


def passages(text: str) -> Iterator[tuple[int, int, int, str]]:
    """(level, first line, last line, words) of each passage; short lines of a message's own text also by themselves."""
    lines = []
    for n, line in enumerate(LINE_END.split(text)):
        mark = QUOTE.match(line)
        words = (line[mark.end():] if mark else line).lower().split()
        lines.append((mark.group().count(">") if mark else 0, n, words))
    for level, found in groupby(lines, key=lambda line: line[0]):
        run = list(found)
        words = [word for line in run for word in line[2]]
        if words:
            yield level, run[0][1], run[-1][1], " ".join(words)
        if level == 0 and len(run) > 1:
            yield from ((0, n, n, " ".join(line)) for _, n, line in run if 0 < len(line) < SEQUENCE)


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        found = [(row, *passage) for row, text in zip(frame["row"], frame["text"]) for passage in passages(text)]
        yield pd.DataFrame(found, columns=["row", "level", "first", "last", "words"])


def _sequences(text: Column) -> Column:
    """Distinct hashes of all sequences of ``SEQUENCE`` words, or of the whole text if it is shorter."""
    words = F.split(text, " ")
    joined = words
    for n in range(1, SEQUENCE):
        rest = F.slice(words, n + 1, F.greatest(F.size(words) - n, F.lit(0)))
        # Where the text has ended, the sequence is null.
        joined = F.zip_with(joined, rest, lambda a, b: F.concat(a, F.lit(" "), b))
    full = F.filter(joined, lambda s: s.isNotNull())
    return F.array_distinct(F.transform(F.when(F.size(full) > 0, full).otherwise(F.array(text)), lambda s: F.xxhash64(s)))


def _hashes(text: str) -> set[int]:
    """Distinct hashes of all sequences of ``SEQUENCE`` words, or of all words as one if there are fewer."""
    words = text.split(" ")
    return set(map(hash, zip(*(words[n:] for n in range(SEQUENCE))))) or {hash(tuple(words))}


def quotes_in(turns: Sequence, texts: Sequence[str], min_share: float) -> Iterator[tuple]:
    """(message, level, first line, last line, size, writer) of the quotes in one conversation, sorted by turn."""
    writers: dict[int, object] = {}
    known: dict[str, set[int]] = {}  # most quotes repeat a whole passage
    for turn, messages in groupby(range(len(turns)), key=lambda i: turns[i]):
        own = []
        for i in messages:
            for level, first, last, words in passages(texts[i]):
                if words not in known:
                    known[words] = _hashes(words)
                hashes = known[words]
                if level == 0:
                    own.append(hashes)
                    continue
                found = Counter(map(writers.get, hashes))
                found.pop(None, None)
                if found and sum(found.values()) >= min_share * len(hashes):
                    size, writer = max((size, writer) for writer, size in found.items())
                    yield i, level, first, last, size, writer
        for hashes in own:
            writers.update(dict.fromkeys(hashes, turn))


@F.pandas_udf(StringType())
def _without(text: pd.Series, cuts: pd.Series) -> pd.Series:
    def own(text, cuts):
        if cuts is None or not len(cuts):
            return text
        gone = {n for first, last in cuts for n in range(first, last + 1)}
        return "\n".join(line for n, line in enumerate(LINE_END.split(text)) if n not in gone).strip()
    return pd.Series([own(t, c) for t, c in zip(text, cuts)], dtype=object)


def _link_dealt(work: WorkTables, placed: DataFrame, min_share: float) -> DataFrame:
    """Quotes in conversations of any length: equal word sequences of a conversation meet in one task."""
    found = (placed.select("row", "text").mapInPandas(_parse, "row long, level int, first int, last int, words string")
             .select("row", "level", "first", "last", _sequences(F.col("words")).alias("hashes")))
    found = work.write("passages", found.join(placed.select("row", "conv", "turn"), "row"))
    each = found.withColumn("hash", F.explode("hashes"))
    quotes = each.where("level > 0").select("conv", "hash", "turn", "row", "level", "first", "last", F.size("hashes").alias("n"))
    # Only what some message of the conversation quotes is needed of the originals, once for each message.
    wanted = quotes.select("conv", "hash").distinct()
    own = each.where("level = 0").select("conv", "hash", "turn").join(wanted, ["conv", "hash"], "left_semi").distinct()
    earlier = Window.partitionBy("conv", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    passage = ["row", "conv", "turn", "level", "first", "last"]
    return (quotes.unionByName(own, allowMissingColumns=True)
            .withColumn("writer", F.max(F.when(F.col("row").isNull(), F.col("turn"))).over(earlier))
            .where(F.col("row").isNotNull() & F.col("writer").isNotNull())
            .groupBy(*passage, "n", "writer").agg(F.count(F.lit(1)).alias("size"))
            .groupBy(*passage, "n").agg(F.sum("size").alias("found"), F.max(F.struct("size", "writer")).alias("best"))
            .where(F.col("found") >= min_share * F.col("n")).select(*passage, "best.size", "best.writer"))


def link_quotes(work: WorkTables, messages: DataFrame, min_share: float = 0.5, task_chars: int = 1_000_000) -> DataFrame:
    """Passages of ``messages`` (row, conv, turn, text) that quote earlier ones, with the turn of their ``writer``.

    At least ``min_share`` of a passage's word sequences must stand in earlier messages of the conversation. Of equal
    sequences the latest counts; the writer is the one of most sequences, of equals the latest. Conversations of
    up to ``task_chars`` characters are searched by one task each.
    """
    placed = messages.where(F.col("conv").isNotNull() & F.col("turn").isNotNull())
    long = work.write("long", placed.groupBy("conv").agg(F.sum(F.length("text")).alias("chars"))
                      .where(F.col("chars") > task_chars).select("conv"))
    kinds = {f.name: f.dataType.simpleString() for f in placed.schema}
    schema = (f"row long, conv {kinds['conv']}, turn {kinds['turn']}, level int, first int, last int, size long, "
              f"writer {kinds['turn']}")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, found = ["row", "conv", "turn", "level", "first", "last", "size", "writer"], []
        rows = (row for frame in frames for row in zip(*(frame[c].tolist() for c in ("conv", "row", "turn", "text"))))
        for conv, same in groupby(rows, key=lambda row: row[0]):
            _, row, turn, text = zip(*same)
            found += [(row[i], conv, turn[i], *quote) for i, *quote in quotes_in(turn, text, min_share)]
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(found, columns=columns)

    short = (placed.join(long, "conv", "left_anti").select("row", "conv", "turn", "text")
             .repartition("conv").sortWithinPartitions("conv", "turn").mapInPandas(search, schema))
    if not long.limit(1).count():
        return short
    return short.unionByName(_link_dealt(work, placed.join(long, "conv", "left_semi"), min_share))


def thread_messages(messages: DataFrame, template: str = "<|{role}|>\n{text}\n", conv_col: str = "conv_id",
                    turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per message with its place in the conversation and its own text.

    Returns the conversation and turn, ``role``, ``parent_turn`` (the message replied to: the one that wrote most of what
    is quoted at the lowest level with a quote that is found; null without any), ``quote_levels`` (deepest level
    with such a quote), ``thread`` (turn of the first message up the replies), ``place`` (from 0, by thread and turn, so
    a reply follows what it answers) and ``formatted`` (own text in ``template``). Lines that begin with ``>`` but quote
    no earlier message stay in the text. Repeated rows stay, with equal values but their own places. Messages
    without a conversation or turn reply to nothing; a null role is ``user`` and a null text is empty.
    """
    work = WorkTables(messages.sparkSession, "threads")
    rows = work.write("messages", messages.select(
        F.monotonically_increasing_id().alias("row"), F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("user")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text")))
    linked = work.write("linked", link_quotes(work, rows))
    parents = (linked.groupBy("conv", "turn", "level", "writer").agg(F.sum("size").alias("size"))
               .groupBy("conv", "turn").agg(F.max(F.struct(F.negative("level"), "size", "writer"))["writer"].alias("parent"),
                                            F.max("level").alias("levels")))
    turns = rows.where(F.col("turn").isNotNull()).select("conv", "turn").distinct()
    up = work.write("up-0", turns.join(parents, ["conv", "turn"], "left")
                    .withColumn("thread", F.coalesce("parent", "turn"))
                    .withColumn("open", F.col("parent").isNotNull()))
    step = 0
    # Each message takes over the thread of the one it points to, so distances double. It is settled once it
    # points to a message that replies to none; only the others are joined again.
    while up.where("open").limit(1).count():
        above = up.select("conv", F.col("turn").alias("thread"), F.col("thread").alias("next"))
        step += 1
        moved = (up.where("open").join(above, ["conv", "thread"])
                 .select("conv", "turn", "parent", "levels", F.col("next").alias("thread"),
                         (F.col("next") != F.col("thread")).alias("open")))
        up = work.write(f"up-{step}", up.where("NOT open").select(moved.columns).union(moved))
        work.drop(f"up-{step - 1}")
    up = up.drop("open")
    cuts = linked.groupBy("row").agg(F.collect_list(F.array("first", "last")).alias("cuts"))
    before, between, after = template.split("{role}")[0], *template.split("{role}")[1].split("{text}")
    # Texts aren't sorted: messages get their places first.
    linked_rows = rows.select("row", "conv", "turn").join(up, ["conv", "turn"], "left").join(cuts, "row", "left")
    placed = number_rows(work, linked_rows, "conv", [F.col("thread").asc_nulls_last(), F.col("turn").asc_nulls_last()], "place")
    return (rows.select("row", "role", "text").join(placed, "row").withColumn("own", _without("text", "cuts")).select(
        F.col("conv").alias(conv_col), F.col("turn").alias(turn_col), "role", F.col("parent").alias("parent_turn"),
        F.coalesce("levels", F.lit(0)).alias("quote_levels"), "thread", "place",
        F.concat(F.lit(before), "role", F.lit(between), "own", F.lit(after)).alias("formatted")))
