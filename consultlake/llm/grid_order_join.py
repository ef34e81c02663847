"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with cosine >= t lie within eps = sqrt(2 - 2t) of each other, and so do their projections
on any orthogonal axes. The vectors are therefore sorted by the cells of a grid of side eps on their
leading principal axes and cut into blocks. Pairs of sequence intervals are then followed down a tree
of bounding boxes, and a pair whose boxes lie more than eps apart is skipped with all that it holds.
Only the block pairs that are left are compared, by exact cosines in double precision.

A block pair returns one row per linked vector (its number of links and the smallest id that it
reaches there), never the pairs themselves, so a dense group of n vectors gives rows in proportion to n.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consultlake.llm.frames import WorkTables, connected_components, local_roots

FAN_OUT = 8


def _usable(vector: F.Column) -> F.Column:
    """True for vectors of finite numbers that aren't all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, n_axes: int) -> dict[int, np.ndarray]:
    """Leading principal axes of the unit vectors of the most frequent length, as {length: matrix}.

    Second moments are summed over all vectors; only their length x length totals reach the driver.
    """
    size = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return {}
    dims = size["size"]

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims, dims))
        for frame in frames:
            if len(frame):
                unit = _unit(np.array(frame["vector"].tolist(), dtype=np.float64))
                total += unit.T @ unit
        i, j = np.triu_indices(dims)
        yield pd.DataFrame({"i": i, "j": j, "x": total[i, j]})

    sums = (vectors.where(F.size("vector") == dims).select("vector").mapInPandas(moments, "i int, j int, x double")
            .groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    matrix = np.zeros((dims, dims))
    matrix[sums["i"], sums["j"]] = sums["x"]
    matrix[sums["j"], sums["i"]] = sums["x"]
    return {dims: np.linalg.eigh(matrix)[1][:, ::-1][:, :n_axes]}


def _blocks(vectors: DataFrame, eps: float, n_axes: int, block_rows: int) -> DataFrame:
    """Vectors in grid order, packed in blocks of one label and length, with their bounding boxes."""
    axes = principal_axes(vectors, n_axes)

    def coordinates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = []
            for v in frame["vector"]:
                unit = _unit(np.asarray(v, dtype=np.float64)[None, :])
                on = (unit @ axes[len(v)] if len(v) in axes else unit[:, :n_axes])[0]
                points.append(np.pad(on, (0, n_axes - len(on))))
            yield frame.assign(point=points, cells=[np.floor(p / eps).astype(np.int32) for p in points])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n = TaskContext.get().partitionId(), 0
        for frame in frames:
            for (label, dims), rows in frame.groupby(["label", "dims"], sort=False):
                for i in range(0, len(rows), block_rows):
                    block = rows.iloc[i:i + block_rows]
                    points = np.array(block["point"].tolist())
                    yield pd.DataFrame({
                        "part": [part], "place": [n], "label": [label], "dims": [dims],
                        "ids": [block["id"].to_numpy()],
                        "data": [np.array(block["vector"].tolist(), dtype=np.float64).tobytes()],
                        "low": [points.min(axis=0)], "high": [points.max(axis=0)]})
                    n += 1

    kinds = dict(vectors.dtypes)
    rows = vectors.withColumn("dims", F.size("vector")).mapInPandas(
        coordinates, f"id bigint, label {kinds['label']}, vector {kinds['vector']}, dims int, "
                     "point array<double>, cells array<int>")
    order = ["label", "dims", "cells", "id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        pack, f"part int, place int, label {kinds['label']}, dims int, ids array<bigint>, data binary, "
              "low array<double>, high array<double>")


def _near_intervals(boxes: DataFrame, eps: float, n_axes: int) -> DataFrame:
    """Pairs (a, b), a <= b, of block positions whose boxes lie within eps, found from the root down."""
    last = boxes.agg(F.max("position")).first()[0]
    depth = 0
    while last is not None and last >= FAN_OUT ** depth:
        depth += 1
    lows, highs = [f"low{i}" for i in range(n_axes)], [f"high{i}" for i in range(n_axes)]
    flat = boxes.select("position", F.struct("label", "dims").alias("key"),
                        *(F.col("low")[i].alias(c) for i, c in enumerate(lows)),
                        *(F.col("high")[i].alias(c) for i, c in enumerate(highs)))
    pairs = boxes.sparkSession.range(1).select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(range(depth)):
        node = F.floor(F.col("position") / FAN_OUT ** level).cast("long")
        nodes = flat.groupBy(node.alias("node")).agg(
            F.min("key").alias("first"), F.max("key").alias("last"),
            *(F.min(c).alias(c) for c in lows), *(F.max(c).alias(c) for c in highs),
        ).withColumn("parent", F.floor(F.col("node") / FAN_OUT).cast("long"))
        x, y = nodes.alias("x"), nodes.alias("y")
        gaps = [F.greatest(F.col(f"x.{lo}") - F.col(f"y.{hi}"), F.col(f"y.{lo}") - F.col(f"x.{hi}"), F.lit(0.0))
                for lo, hi in zip(lows, highs)]
        near = reduce(lambda s, g: s + g * g, gaps, F.lit(0.0)) <= eps * eps
        pairs = (pairs.join(x, F.col("a") == F.col("x.parent")).join(y, F.col("b") == F.col("y.parent"))
                 .where((F.col("x.node") <= F.col("y.node")) & (F.col("x.first") <= F.col("y.last"))
                        & (F.col("y.first") <= F.col("x.last")) & near)
                 .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    return pairs


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", n_axes: int = 8, block_rows: int = 1024) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (true for that smallest id).
    A null label, a null, empty or zero vector and one with null or non-finite components link with
    nothing; nor do vectors of different lengths. Equal vectors link. Ids are whole numbers and unique.
    An empty table gives an empty result, and other columns are ignored.
    """
    work = WorkTables(vectors.sparkSession, "near-vectors")
    eps = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    source = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                            F.col(vector_col).alias("vector"))
    usable = source.where(F.col("label").isNotNull() & _usable(F.col("vector")))
    blocks = work.write("blocks", _blocks(usable, eps, n_axes, block_rows))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocks.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # a row per partition
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    placed = blocks.join(offsets, "part").withColumn("position", F.col("offset") + F.col("place"))
    pairs = work.write("pairs", _near_intervals(placed.select("position", "label", "dims", "low", "high"), eps, n_axes))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        units = [_norms(np.frombuffer(d).reshape(-1, dims)) for d, dims in zip(frame["data"], frame["dims"])]
        (a, na), (b, nb) = units[0], units[-1]
        linked = (a @ b.T) / (na[:, None] * nb[None, :]) >= threshold
        ids = [np.asarray(x) for x in frame["ids"]]
        if len(frame) == 1:
            np.fill_diagonal(linked, False)
            ids, links = ids[0], linked.sum(axis=1)
        else:
            whole = np.zeros((len(a) + len(b),) * 2, dtype=bool)
            whole[:len(a), len(a):] = linked
            linked = whole | whole.T
            ids, links = np.concatenate(ids), linked.sum(axis=1)
        some = links > 0
        if not some.any():
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")
        order = np.flatnonzero(some)[np.argsort(ids[some], kind="stable")]
        roots = local_roots(linked[np.ix_(order, order)])
        return pd.DataFrame({"id": ids[order], "links": links[order], "root": ids[order][roots]})

    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("position"))
    found = (sides.join(placed.select("position", "label", "dims", "ids", "data"), "position")
             .groupBy("a", "b").applyInPandas(compare, "id bigint, links bigint, root bigint"))
    found = work.write("links", found)
    roots = connected_components(work, found.select(F.col("id").alias("u"), F.col("root").alias("v")))
    links = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "id")
    return (source.select("id").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))


def _norms(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled by their largest component, which no cosine depends on, and their norms."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows, np.linalg.norm(rows, axis=1)
