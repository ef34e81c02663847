"""Removal of passages that occurred before, by a sparse suffix array that is sorted in buckets.

A passage of ``min_bytes`` bytes holds many short grams; the one with the smallest hash is its anchor, wherever the
passage stands. So only texts around anchors whose gram occurs twice or more can hold a repeat. Those are sorted:
sampled splitters deal them to buckets by the bytes that the anchor leads with, and each bucket sorts all suffixes in
its share by multikey quicksort, eight bytes at a time, as long as they tie. Of suffixes that still tie after
``min_bytes`` bytes, all but the earliest are repeats. Suffixes whose leading bytes reach across the border of a share
are compared once more with those beyond it, so an anchor that a third of all texts hold needs no task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables

PIECE = 1 << 20  # starts of passages looked at together in a long text
_PLACE = np.uint64((1 << 21) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _ODD


def anchors(text: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of all passages of ``size`` bytes in ``text``, a passage's being its ``gram`` bytes of smallest hash.

    Returns hash, place, first passage and number of passages for each run of passages with one anchor.
    ``gram`` is a power of two.
    """
    hashes = _mixed(text.astype(np.uint64) + np.uint64(1))
    width = 1
    while width < gram:
        hashes = _mixed(hashes[:-width]) + hashes[width:]
        width *= 2
    hashes = _mixed(hashes)
    least, span, grams = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, size - gram + 1
    while span * 2 <= grams:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = len(text) - size + 1
    place = (np.minimum(least[:n], least[grams - span:][:n]) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return hashes[place[first]].view(np.int64), place[first], first, np.diff(np.r_[first, n])


def _without_periods(text: bytes, size: int, found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Runs to keep, and (start, stop) of those that only repeat what stands a few bytes before, as in a ruled line."""
    hashes, place, first, count = found
    keep, repeats = np.ones(len(first), bool), []
    for i in np.flatnonzero(hashes[1:] == hashes[:-1]) + 1:
        start, stop, back = int(first[i]), int(first[i] + count[i]) + size - 1, int(place[i] - place[i - 1])
        if start >= back and text[start:stop] == text[start - back:stop - back]:
            keep[i] = False
            if repeats and repeats[-1][1] >= start:
                repeats[-1] = (repeats[-1][0], stop)
            else:
                repeats.append((start, stop))
    return keep, repeats


def tied_suffixes(text: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """True for each start whose ``size`` bytes of ``text`` also begin at an earlier one of ``starts``.

    Multikey quicksort: suffixes are sorted by their next eight bytes within groups that tie so far.
    """
    data = np.frombuffer(text + bytes(8), np.uint8)
    words = np.ndarray((len(data) - 7,), ">u8", data, 0, (1,)).astype(np.uint64)
    tied, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in [*range(0, size - 8, 8), size - 8]:
        keys = words[starts[tied] + depth]
        order = np.lexsort((keys, group))
        tied, keys, group = tied[order], keys[order], group[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])][:len(tied)]
        group = np.cumsum(new) - 1
        several = np.bincount(group, minlength=1)[group] > 1
        tied, group = tied[several], group[several]
    later = np.zeros(len(starts), bool)
    later[tied[1:][group[1:] == group[:-1]]] = True
    return later


def _together(parts: Iterator[dict], most: int = 50_000) -> Iterator[pd.DataFrame]:
    """Frames of some size out of the columns of many texts. A single value stands for all rows of its text."""
    held, n = [], 0

    def frame() -> pd.DataFrame:
        sizes = [len(part["cut"]) for part in held]
        return pd.DataFrame({
            name: list(chain.from_iterable(part[name] for part in held)) if isinstance(value, list)
            else np.concatenate([part[name] for part in held]) if isinstance(value, np.ndarray)
            else np.repeat([part[name] for part in held], sizes) for name, value in held[0].items()})

    for part in parts:
        held.append(part)
        n += len(part["cut"])
        if n >= most:
            yield frame()
            held, n = [], 0
    if n:
        yield frame()


def _compare(frame: pd.DataFrame, size: int) -> Iterator[pd.DataFrame]:
    """Repeats within a share of the sorted texts around anchors, and passages to compare beyond its borders."""
    # Rows with equal leading bytes come in the order of their documents, so the first of equal ones is the earliest.
    again = frame.duplicated(["at", "text"]).to_numpy()
    copies = frame[again]
    yield pd.DataFrame({"row": copies["row"], "start": copies["start"], "stop": copies["start"] + copies["text"].str.len().astype("int64")})
    frame = frame[~again]
    lengths = frame["text"].str.len().to_numpy().astype(np.int64)
    counts = lengths - size + 1
    owner = np.repeat(np.arange(len(frame)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    base = np.cumsum(lengths) - lengths
    text = b"".join(frame["text"])
    later = tied_suffixes(text, base[owner] + inside, size)
    begin = later & ~np.r_[False, later[:-1] & (owner[1:] == owner[:-1])][:len(later)]
    end = later & ~np.r_[later[1:] & (owner[1:] == owner[:-1]), False][:len(later)]
    row, start, doc = (frame[c].to_numpy() for c in ("row", "start", "doc"))
    yield pd.DataFrame({"row": row[owner[begin]], "start": start[owner[begin]] + inside[begin],
                        "stop": start[owner[end]] + inside[end] + size})
    lead = frame["lead"]
    border = ((lead == lead.iloc[0]) | (lead == lead.iloc[-1])).to_numpy()
    for i in range(0, len(owner), 100_000):
        open_ = i + np.flatnonzero(border[owner[i:i + 100_000]] & ~later[i:i + 100_000])
        places = (base[owner[open_]] + inside[open_]).tolist()
        yield pd.DataFrame({"row": row[owner[open_]], "start": start[owner[open_]] + inside[open_],
                            "doc": doc[owner[open_]], "passage": [text[p:p + size] for p in places]})


def _cut(text: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """``text`` without ``spans`` (packed start and stop), and the number of maximal runs removed."""
    spans = np.sort(spans)
    starts, stops = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.flatnonzero(np.r_[True, starts[1:] > stops[:-1]])
    starts, stops = starts[new], stops[np.r_[new[1:] - 1, len(stops) - 1]]
    edges = zip([0, *stops.tolist()], [*starts.tolist(), len(text)])
    return b"".join([text[a:b] for a, b in edges]), len(starts)


def remove_repeats(docs: DataFrame, min_bytes: int = 100, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = False) -> DataFrame:
    """Remove each byte of the texts that a string of ``min_bytes`` bytes covers which also starts earlier.

    Earlier is in a document of smaller id or before in the same one; strings are judged on the input, in UTF-8, and
    don't cross documents. Returns one row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the bytes left, and with ``with_text`` those bytes as ``kept``.
    A null text is an empty one. Repeated rows and ids stay rows of their own, in an order that is fixed for the run;
    null ids come last. An empty table gives an empty result, and other columns are ignored.
    """
    if min_bytes < 24:
        raise ValueError("passages need 24 bytes or more")
    gram = 1 << (min_bytes // 3).bit_length() - 1
    work = WorkTables(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = work.write("rows", texts.withColumn("row", F.monotonically_increasing_id()))
    doc = F.coalesce("id", F.lit((1 << 63) - 1))

    # Of equal texts, only the first goes on: all others are repeats from end to end.
    long = rows.where(F.length("text") >= min_bytes)
    whole = work.write("whole", long.select("row", doc.alias("doc"), F.length("text").alias("n"), F.unhex(F.sha2("text", 256)).alias("digest")))
    firsts = whole.groupBy("digest").agg(F.min(F.struct("doc", "row"))["row"].alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = work.write("copies", whole.join(firsts.where("copies > 1"), "digest").where(F.col("row") != F.col("first")).select("row", "n"))

    def mark(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            for row, text in zip(frame["row"], frame["text"]):
                data = np.frombuffer(text, np.uint8)
                for offset in range(0, len(text) - min_bytes + 1, PIECE):
                    piece = slice(offset, offset + PIECE + min_bytes - 1)
                    found = anchors(data[piece], min_bytes, gram)
                    keep, repeats = _without_periods(text[piece], min_bytes, found)
                    hashes, place, first, count = (f[keep] for f in found)
                    yield {"row": row, "gram": hashes, "repeat": False, "cut": (first + offset) << 32 | count << 16 | place - first}
                    if repeats:
                        spans = np.array([a + offset << 32 | b + offset for a, b in repeats])
                        yield {"row": row, "gram": np.zeros(len(spans), np.int64), "repeat": True, "cut": spans}

    marks = work.write("marks", long.select("row", "text").mapInPandas(
        lambda frames: _together(mark(frames)), "row bigint, gram bigint, repeat boolean, cut bigint"))
    own = marks.where("not repeat").select("row", "gram", "cut").join(copies, "row", "left_anti")
    shared = own.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    cuts = work.write("cuts", own.join(shared, "gram", "left_semi").groupBy("row").agg(F.collect_list("cut").alias("cuts")))
    periods = work.write("periods", marks.where("repeat").join(copies, "row", "left_anti").select("row", "cut"))
    work.drop("marks")

    def around(frames: Iterator[pd.DataFrame]) -> Iterator[dict]:
        for frame in frames:
            for row, doc_, text, packed in zip(frame["row"], frame["doc"], frame["text"], frame["cuts"]):
                start, count, at = packed >> 32, packed >> 16 & 0xFFFF, packed & 0xFFFF
                stops = (start + count + min_bytes - 1).tolist()
                yield {"row": row, "doc": doc_, "cut": start, "at": at, "text": [text[a:b] for a, b in zip(start.tolist(), stops)]}

    suffixes = long.select("row", doc.alias("doc"), "text").join(cuts, "row").mapInPandas(
        lambda frames: _together(around(frames)), "row bigint, doc bigint, cut bigint, at bigint, text binary").withColumnRenamed("cut", "start")
    order = ["lead", "doc", "row", "start"]
    lead = F.substring("text", F.col("at") + 1, F.lit(gram))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                for found in _compare(frame, min_bytes):
                    if len(found):
                        found = found.reindex(columns=["row", "start", "stop", "doc", "passage"])
                        yield found.astype({"stop": "Int64", "doc": "Int64"}).astype({"passage": object}).where(found.notna(), None)

    found = work.write("found", suffixes.withColumn("lead", lead).repartitionByRange(*order).sortWithinPartitions(*order)
                       .mapInPandas(compare, "row bigint, start bigint, stop bigint, doc bigint, passage binary"))
    borders = found.where(F.col("passage").isNotNull()).select("row", "start", "doc", F.unhex(F.md5("passage")).alias("passage"))
    earliest = (borders.groupBy("passage").agg(F.min(F.struct("doc", "row", "start")).alias("first"), F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("passage", "first"))
    beyond = borders.join(earliest, "passage").where(F.struct("doc", "row", "start") != F.col("first"))
    packed = F.shiftleft("start", 32).bitwiseOR(F.col("stop")).alias("span")
    spans = (found.where(F.col("passage").isNull()).select("row", packed)
             .union(beyond.withColumn("stop", F.col("start") + min_bytes).select("row", packed))
             .union(periods)
             .union(copies.select("row", F.col("n").cast("long"))))  # from 0 to n
    spans = work.write("spans", spans.groupBy("row").agg(F.collect_list("span").alias("spans")))

    @F.pandas_udf("n_removed bigint, n_spans bigint, kept_sha256 string" + (", kept binary" if with_text else ""))
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts_, spans_ in batches:
            out = []
            for text, removed in zip(texts_, spans_):
                kept, n = (b"", 0) if removed is None else _cut(text, removed)
                out.append((len(text or b"") - len(kept), n, hashlib.sha256(kept).hexdigest(), kept)[:4 if with_text else 3])
            yield pd.DataFrame(out, columns=["n_removed", "n_spans", "kept_sha256", "kept"][:4 if with_text else 3])

    changed = F.col("spans").isNotNull()
    result = rows.join(spans, "row", "left").withColumn("cut", cut(F.when(changed, F.col("text")), "spans"))
    return result.select(
        F.col("id").alias(id_col), F.length("text").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans",
        F.when(changed, F.col("cut.kept_sha256")).otherwise(F.sha2("text", 256)).alias("kept_sha256"),
        *([F.when(changed, F.col("cut.kept")).otherwise(F.col("text")).alias("kept")] if with_text else []))
