"""Near-duplicate texts by a chosen-path join on the Jaccard similarity of word n-grams.

Each text is a set of n-grams. In a run, every set draws one of its n-grams at random, the same one as
another set with a probability equal to their similarity, and the sets are split by what they drew.
Small buckets are compared in full by signatures of all draws, and so are large ones of which nearly all sets
are near copies of one; other large buckets are split again by another draw. Runs repeat until a pair at the threshold is found with the target recall.
What the runs connect is then verified: within such a group, all sets are compared exactly.

Texts with equal sets are one class and travel once. No step returns the pairs of a group, only one row per
text with its number of links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables, connected_components, deal_block_pairs, local_roots, runs_of

DRAWS = 64
LEVELS = 4
PIVOTS = 4  # sets of a large bucket that all others are compared with first
FEW_BLOCKS = 2  # a large bucket is compared as a whole if the sets apart from its largest group fill no more blocks
RUNS_AT_ONCE = 8
MAX_RUNS = 64
MARGIN = 0.22  # a signature's estimate is too low by more than this for one pair at 0.8 in 20,000 or fewer
MAX_BROADCAST_IDS = 2_000_000
_MIX = np.random.default_rng(11).integers(1, 1 << 63, size=64, dtype=np.uint64) | np.uint64(1)
_DRAW = np.random.default_rng(12).integers(1, 1 << 32, size=(2, DRAWS), dtype=np.uint64).astype(np.uint32) | np.uint32(1)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's lower-case word n-grams; of all words if there are fewer than n."""
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(n, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total += (hashes[i:len(words) - width + 1 + i] ^ (hashes[i:len(words) - width + 1 + i] >> np.uint64(31))) * _MIX[i % 64]
    total ^= total >> np.uint64(32)
    return np.unique(total * _MIX[-1])


def draws(grams: np.ndarray) -> np.ndarray:
    """What the set draws: for each of ``DRAWS`` random orders, its first n-gram's 32-bit mark."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    best = np.full(DRAWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 4096):
        mixed = low[i:i + 4096, None] * _DRAW[0]
        mixed ^= mixed >> np.uint32(15)
        best = np.minimum(best, (mixed * _DRAW[1]).min(axis=0))
    return best


def _paths(run: int) -> list[int]:
    """The draws that split the sets in a run, level by level.

    Runs share no draw until all have been used, so what one run misses doesn't make the next one miss it.
    """
    cycle, place = divmod(run, DRAWS // LEVELS)
    return np.random.default_rng(1000 + cycle).permutation(DRAWS)[place * LEVELS:][:LEVELS].tolist()


def missed_share(threshold: float, levels: int, runs: int) -> float:
    """The share of pairs at ``threshold`` that no run finds if they have to agree in the draws of ``levels`` levels.

    All runs take their draws from the same signature, so it is summed over the number of draws a pair agrees in.
    Pairs that agree in too few are never linked.
    """
    missed = 0.0
    for same in range(DRAWS + 1):
        chance = math.comb(DRAWS, same) * threshold ** same * (1 - threshold) ** (DRAWS - same)
        together = math.comb(same, levels) / math.comb(DRAWS, levels) if same >= (threshold - MARGIN) * DRAWS else 0.0
        missed += chance * (1 - together) ** runs
    return missed


def _near_pivots(bucket: DataFrame, marks: DataFrame, same: float) -> DataFrame:
    """Rows (key, id) of large buckets with the ``pivot`` that they agree with in ``same`` draws or more, else null.

    ``place`` is the pivot's number within the bucket, or -1. Of pivots that agree with each other, the first one counts.
    Sets near one pivot are connected through it, so a group of many near copies gives a row per copy and not one
    for each of the others.
    """
    rows = bucket.join(marks, "id")
    chosen = [F.min(F.struct(F.xxhash64(F.lit(i), "id"), "id", "marks")) for i in range(PIVOTS)]
    pivots = rows.groupBy("key").agg(F.array(*[c["id"] for c in chosen]).alias("ids"), F.concat(*[c["marks"] for c in chosen]).alias("pivots"))

    @F.pandas_udf("int")
    def nearest(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for own, others in batches:
            a = np.frombuffer(b"".join(own), np.uint8).reshape(-1, 1, DRAWS)
            b = np.frombuffer(b"".join(others), np.uint8).reshape(-1, PIVOTS, DRAWS)
            near = (a == b).sum(axis=2) >= same
            first = np.stack([((b == b[:, i:i + 1]).sum(axis=2) >= same).argmax(axis=1) for i in range(PIVOTS)], axis=1)
            yield pd.Series(np.where(near.any(axis=1), first[np.arange(len(a)), near.argmax(axis=1)], -1))

    place = nearest("marks", "pivots")
    return (rows.join(pivots, "key").withColumn("place", place)
            .select("key", "id", "place", F.when(F.col("place") >= 0, F.get("ids", F.col("place"))).alias("pivot")))


def _group_sizes(bucket: DataFrame) -> DataFrame:
    """For each ``key`` of (key, id, place): all its rows, the ``place`` of its commonest pivot and the rows ``near`` that one."""
    hub = F.max(F.when(F.col("place") >= 0, F.struct("n", "place")))
    return (bucket.groupBy("key", "place").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("key").agg(F.sum("n").alias("all"), hub.alias("hub"))
            .select("key", "hub.place", F.coalesce("hub.n", F.lit(0)).alias("near"), "all"))


def _deal_crowded(bucket: DataFrame, block_rows: int) -> DataFrame:
    """Deal the rows of large buckets (key, id, place) to pairs of blocks, so that all unconnected rows meet once.

    The rows near a bucket's commonest pivot are connected, so they meet only the others. A row is copied once for
    each block of others, not for each block of the bucket, and a bucket without others needs no comparison.
    """
    sizes = (_group_sizes(bucket).where("near < all")
             .select("key", F.coalesce("place", F.lit(-2)).alias("hub"),
                     F.ceil((F.col("all") - F.col("near")) / block_rows).cast("int").alias("others"),
                     F.ceil(F.col("near") / block_rows).cast("int").alias("nears")))
    mark, is_near = F.xxhash64(F.lit("block"), "id"), F.col("place") == F.col("hub")
    return (bucket.join(sizes, "key")
            .withColumn("block", F.when(is_near, F.col("others") + F.pmod(mark, F.greatest("nears", F.lit(1))))
                        .otherwise(F.pmod(mark, "others")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(is_near, 0).otherwise(F.col("nears")))))
            .select("key", "id", "place", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b")))


def _candidates(work: WorkTables, nodes: DataFrame, threshold: float, recall: float, bucket_rows: int) -> DataFrame:
    """Edges (u, v) that connect the sets whose signatures agree nearly enough in a shared bucket.

    A set whose buckets were small at an early level has met all that drew the same there, so it needs fewer runs than
    one that had to agree in more draws. Later runs therefore begin at the first level that still needs them.
    ``reached`` holds the deepest level of each set whose bucket had to be split, and in how many runs the first one was.
    A set has met all others once enough runs have compared it at the first level, whatever the rest did.
    """
    found, reached, deepest, run, whole = None, None, 1, 0, 0
    sure = lambda level, runs: missed_share(threshold, level, runs) <= 1 - recall
    alike = (threshold - MARGIN) * DRAWS

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in runs_of(frames, ["key", "block_a", "block_b"]):
            if len(rows) < 2:
                continue
            marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), DRAWS)
            same = np.zeros((len(rows),) * 2, np.uint8)
            for d in range(DRAWS):
                same += marks[:, d, None] == marks[None, :, d]
            ids = rows["id"].to_numpy()
            linked, group, first = same >= alike, rows["place"].to_numpy(), np.arange(len(rows))
            if group.max() >= 0:  # rows near one pivot are connected already and count as one
                linked |= (group[:, None] == group[None, :]) & (group >= 0)
                first = np.unique(np.where(group >= 0, group, -2 - first), return_index=True)[1]
            roots = local_roots(linked)
            other = first[roots[first] != first]
            if len(other):
                yield pd.DataFrame({"u": ids[other], "v": ids[roots[other]]})

    while run == 0 or (not sure(deepest, run) and run < MAX_RUNS):
        again, runs, begin = nodes, RUNS_AT_ONCE, 0
        if run and sure(1, run):
            unsure = min(level for level in range(2, deepest + 1) if not sure(level, run))
            spare = max(n for n in range(whole) if sure(1, whole - n))
            rest, begin = reached.where((F.col("reached") >= unsure) & (F.col("splits") > spare)).select("id"), unsure - 1
            left = rest.count()
            if not left:
                break
            again = nodes.join(F.broadcast(rest) if left <= MAX_BROADCAST_IDS else rest, "id", "left_semi")
            # All runs that are still needed at once, if they have no more rows than the first ones.
            needed = next((r for r in range(run, MAX_RUNS) if sure(deepest, r)), MAX_RUNS) - run
            runs = min(needed, RUNS_AT_ONCE * nodes.count() // max(left, 1))
        keys = [F.struct(F.array(*[F.xxhash64(F.lit(r), *[F.get("draws", F.lit(d)) for d in _paths(r)[:level]])
                                   for level in range(1, LEVELS + 1)]).alias("keys"))
                for r in range(run, run + runs)]
        active = again.select("id", F.explode(F.array(*keys)).alias("path")).select("id", "path.keys")
        leaves, crowded, deeper = [], [], [] if reached is None else [reached]
        for level in range(begin, LEVELS):
            active = active.withColumn("key", F.col("keys")[level])
            shared = active.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            name = f"run-{run}-level-{len(leaves)}"
            stored = work.write(name, active.join(shared, "key"))
            leaves.append(stored.where(F.col("n") <= bucket_rows).select("key", "id"))
            large = stored.where(F.col("n") > bucket_rows)
            if not large.limit(1).count():
                break
            near = work.write(f"run-{run}-pivots-{len(crowded)}", _near_pivots(large.select("key", "id"), nodes.select("id", "marks"), alike))
            crowded.append(near)
            if level == LEVELS - 1:  # buckets that no level could make small
                break
            many = F.col("all") - F.col("near") > FEW_BLOCKS * bucket_rows
            split = work.write(f"run-{run}-split-{len(crowded)}", _group_sizes(near).where(many).select("key"))
            if split.isEmpty():
                break
            crowded[-1] = near.join(split, "key", "left_anti")
            active = large.join(split, "key", "left_semi").select("id", "keys")
            deeper.append(active.select("id", F.lit(level + 2).alias("reached"), F.lit(int(level == 0)).cast("long").alias("splits")))
        order = ["key", "block_a", "block_b"]
        rows = deal_block_pairs(reduce(DataFrame.union, leaves).withColumn("place", F.lit(-1)), "key", "id", bucket_rows)
        if crowded:
            together = reduce(DataFrame.union, crowded)
            rows = rows.select(*order, "id", "place").union(_deal_crowded(together, bucket_rows).select(*order, "id", "place"))
            starred = together.where("id != pivot").select(F.col("id").alias("u"), F.col("pivot").alias("v")).distinct()
            found = starred if found is None else found.union(starred)
        dealt = rows.join(nodes.select("id", "marks"), "id")
        edges = (dealt.select(*order, "id", "place", "marks").repartition(*order).sortWithinPartitions(*order)
                 .mapInPandas(compare, "u bigint, v bigint").distinct())
        edges = work.write(f"run-{run}-edges", edges)
        found = edges if found is None else found.union(edges)
        whole += 0 if begin else runs
        if deeper:
            reached = work.write(f"run-{run}-reached", reduce(DataFrame.union, deeper).groupBy("id").agg(
                F.max("reached").alias("reached"), F.sum("splits").alias("splits")))
        deepest = max(deepest, begin + len(leaves))  # the pairs hardest to find are those that only meet there
        for level in range(len(leaves)):
            work.drop(f"run-{run}-level-{level}")
        run += runs
    return found


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, gram, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1  # what only one set holds is in no intersection
    place = np.cumsum(common) - 1
    keep = common[gram]
    owner, gram = owner[keep], place[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((n, n), np.float32)
    width = 4096
    for begin in range(0, int(common.sum()), width):
        lo, hi = np.searchsorted(gram, [begin, begin + width])
        has = np.zeros((n, width), np.float32)
        has[owner[lo:hi], gram[lo:hi] - begin] = 1
        shared += has @ has.T
    return shared.astype(np.int64)


def join_similar_texts(docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.9999,
                       bucket_rows: int = 256, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link texts whose word ``n``-gram sets have a Jaccard similarity of ``threshold`` or more.

    Words are lower-case and separated by white space. Returns one row per document: the id, ``class_id`` (smallest
    id with the same set), ``component_id`` (smallest id reachable by links), ``n_links`` (other documents linked
    directly, equal ones included) and ``kept`` (true for one document of each component, that smallest id).
    A null text and one without words link with nothing; a text of fewer than ``n`` words is one n-gram.
    Ids are whole numbers and unique. An empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    work = WorkTables(spark, "ngram-join")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sets = [ngram_set(t, n) for t in frame["text"]]
            marks = [draws(s) if len(s) else None for s in sets]
            yield pd.DataFrame({"id": frame["id"],
                                "key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                                "draws": [None if m is None else m.tobytes() for m in marks],
                                "marks": [None if m is None else m.astype(np.uint8).tobytes() for m in marks]})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = work.write("described", texts.mapInPandas(describe, "id bigint, key binary, draws binary, marks binary"))
    firsts = (described.where(F.col("key").isNotNull()).groupBy("key")
              .agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("copies")))
    classes = work.write("classes", firsts)
    sketch = described.join(classes.select(F.col("class_id").alias("id"), "copies"), "id")
    number = lambda d: F.conv(F.hex(F.substring("draws", 4 * d + 1, 4)), 16, 10).cast("long")
    nodes = work.write("nodes", sketch.select("id", "copies", "marks", F.array(*map(number, range(DRAWS))).alias("draws")))

    edges = _candidates(work, nodes, threshold, recall, bucket_rows)
    groups = work.write("groups", connected_components(work, edges, "candidates").withColumnRenamed("node", "id"))
    members = groups.join(nodes.select("id", "copies"), "id")
    if groups.count() <= MAX_BROADCAST_IDS:  # beyond it, the texts are shuffled to the ids
        members = F.broadcast(members)

    def sets_of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.drop(columns="text").assign(grams=[ngram_set(t, n).tobytes() for t in frame["text"]])

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in runs_of(frames, ["component", "block_a", "block_b"]):
            rows = rows.sort_values("id")
            sets = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
            sizes = np.array([len(s) for s in sets])
            shared = _shared_counts(sets)
            linked = shared / (sizes[:, None] + sizes[None, :] - shared) >= threshold
            np.fill_diagonal(linked, False)
            a, b, block = (rows[c].to_numpy() for c in ("block_a", "block_b", "block"))
            if a[0] != b[0]:  # pairs within a block are counted where it meets itself
                linked &= block[:, None] != block[None, :]
            ids = rows["id"].to_numpy()
            yield pd.DataFrame({"id": ids, "links": linked @ rows["copies"].to_numpy(), "root": ids[local_roots(linked)]})

    grams = work.write("grams", texts.join(members, "id").select("id", "component", "copies", "text").mapInPandas(
        sets_of, "id bigint, component bigint, copies bigint, grams binary"))
    order = ["component", "block_a", "block_b"]
    links = work.write("links", deal_block_pairs(grams, "component", "id", bucket_rows).repartition(*order)
                       .sortWithinPartitions(*order)
                       .select("id", "component", "copies", "grams", "block", "block_a", "block_b")
                       .mapInPandas(verify, "id bigint, links bigint, root bigint"))
    roots = connected_components(work, links.select(F.col("id").alias("u"), F.col("root").alias("v")), "linked")
    of_class = (classes.join(links.groupBy(F.col("id").alias("class_id")).agg(F.sum("links").alias("links")), "class_id", "left")
                .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
                .select("key", "class_id", F.coalesce("component", "class_id").alias("component_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return described.select("id", "key").join(of_class, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
