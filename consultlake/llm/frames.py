"""Building blocks shared by the corpus operators: staged tables, block pairs, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consultlake.session import new_work_dir


class WorkTables:
    """Parquet tables that one run writes below the cluster's shared folder.

    Writing a stage cuts its lineage: a lost executor costs the tasks it ran, not the stages before.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the stored rows."""
        df.write.option("compression", "zstd").parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that this run wrote and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def runs_of(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield the rows of each key from frames that are sorted by ``keys``, one key at a time."""
    held: list[pd.DataFrame] = []
    last = None
    for frame in frames:
        if frame.empty:
            continue
        values = [frame[k].to_numpy() for k in keys]
        new = np.zeros(len(frame), dtype=bool)
        new[0] = True
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        starts = np.flatnonzero(new)
        first = tuple(v[0] for v in values)
        if held and first != last:
            yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            held = []
        for begin, end in zip(starts[:-1], starts[1:]):
            if held:
                held.append(frame.iloc[begin:end])
                yield pd.concat(held, ignore_index=True)
                held = []
            else:
                yield frame.iloc[begin:end]
        held.append(frame.iloc[starts[-1]:])
        last = tuple(v[-1] for v in values)
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def deal_block_pairs(rows: DataFrame, key: str, row_id: str, block_rows: int) -> DataFrame:
    """Deal the rows of each ``key`` to pairs of blocks, so that any two rows of a key meet once.

    Adds ``block_a`` <= ``block_b`` and ``block``, the row's own block. A key of up to ``block_rows``
    rows is one block; a larger one becomes n blocks and n * (n + 1) / 2 tasks-sized groups, and each
    of its rows is copied n times. No group grows with the size of the key.
    """
    large = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows)
             .select(key, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))
    own = F.pmod(F.xxhash64(F.lit("block"), row_id), F.col("_blocks")).cast("int")
    return (rows.join(large, key, "left")
            .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
            .withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("block_a", F.least("block", "_other"))
            .withColumn("block_b", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def number_rows(work: WorkTables, rows: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the place of each row among those of its ``key``, from 0 in ``order``; null is one key.

    Rows are sorted over all tasks and stored, then numbered within each file. A key that goes on from file to
    file, however many rows it has, only adds what earlier files hold; there are fewer such offsets than files.
    """
    by = [F.col(key).asc_nulls_first(), *order]
    stored = work.write(f"{name}-sorted", rows.repartitionByRange(*by).sortWithinPartitions(*by)).select(
        "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    earlier = Window.partitionBy(key).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    held = (stored.groupBy(key, "_file").agg(F.count(F.lit(1)).alias("_n"))
            .select(F.col(key).alias("_key"), F.col("_file").alias("_in"), F.sum("_n").over(earlier).alias("_before"))
            .where(F.col("_before") > 0))
    place = F.row_number().over(Window.partitionBy(key, "_file").orderBy("_at")) - 1
    return (stored.withColumn(name, place)
            .join(F.broadcast(held), F.col(key).eqNullSafe(F.col("_key")) & (F.col("_file") == F.col("_in")), "left")
            .withColumn(name, F.col(name) + F.coalesce("_before", F.lit(0)))
            .drop("_file", "_at", "_key", "_in", "_before"))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each index of a symmetric boolean link matrix."""
    n = len(linked)
    root = np.arange(n)
    reach = linked | np.eye(n, dtype=bool)
    while True:
        new = np.where(reach, root[None, :], n).min(axis=1)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected_components(work: WorkTables, edges: DataFrame, name: str = "components") -> DataFrame:
    """Return (node, component): the smallest node id reachable from each node of ``edges`` (u, v).

    Alternates two star contractions: every node hands its larger neighbours, then its smaller ones,
    to its smallest neighbour. Rows never outnumber the edges, and rounds grow with the logarithm of
    the longest chain. Nodes without an edge to another node don't appear.
    """
    u, v = F.col("u"), F.col("v")
    now = work.write(f"{name}-0", edges.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))
                     .distinct())
    mark, step = None, 0
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark or seen[0] == 0:
            break
        mark, step = seen, step + 1
        both = now.union(now.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v")).where(u != v)
        large = work.write(f"{name}-{step}-large", large.distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where(v != F.col("m")).select(v.alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")))
        new = work.write(f"{name}-{step}", small.distinct())
        work.drop(f"{name}-{step - 1}")
        work.drop(f"{name}-{step}-large")
        now = new
    roots = now.select(v.alias("node"), v.alias("component")).distinct()
    return now.select(u.alias("node"), v.alias("component")).union(roots)
