"""Copy removal on landed tables keeps exactly one row per key."""

import collections
import os

import pyarrow as pa
import pyarrow.parquet as pq

from consultlake.sources.tables import drop_copies

SCHEMA = pa.schema([("body_id", pa.int64()), ("run_id", pa.int64()), ("body", pa.string())])

# Made-up landed bodies: ids 1 and 3 repeat across files, id 3 also inside one file, and a null
# id appears twice (copies of each other, as landing retries would produce).
FILE_A = [(1, 10, '{"a": 1}'), (2, 10, '{"b": 2}'), (3, 11, ""), (3, 11, ""), (None, 12, None)]
FILE_B = [(1, 10, '{"a": 1}'), (4, 12, "[]"), (None, 12, None), (3, 11, "")]


def _write(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(c, type=f.type) for f, c in zip(SCHEMA, cols)}, schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, name))


def _brute_force(rows):
    seen = {}
    for row in rows:
        seen.setdefault(row[0], row)
    return collections.Counter(seen.values())


def test_one_row_per_key_is_kept(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed_bodies.parquet")
    os.makedirs(folder)
    _write(folder, "part-a.parquet", FILE_A)
    _write(folder, "part-b.parquet", FILE_B)
    expected = _brute_force(FILE_A + FILE_B)
    got = drop_copies(spark.read.parquet(folder), "body_id")
    assert collections.Counter(tuple(r) for r in got.collect()) == expected


def test_rows_without_copies_all_stay(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "feed_bodies.parquet")
    os.makedirs(folder)
    _write(folder, "part-a.parquet", [(1, 1, "x"), (2, 1, None)])
    got = drop_copies(spark.read.parquet(folder), "body_id")
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, "x"), (2, 1, None)]
