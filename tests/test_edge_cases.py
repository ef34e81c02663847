"""Odd but valid input: mixed elements, repeated keys, missing runs, texts that look like marks."""

import json

from pyspark.sql import types as T

from consultlake.jobs import audits, history, records
from consultlake.sources.files import export_csv, read_csv
from tests.helpers import T0, write_folder

PAGE = {"data": [{"id": "a", "attributes": {"name": "A", "state": "published"}}, 5, None], "meta": {"total": 3}}


def folder_with(scratch_dir, manifests, feed="[]", page=None):
    return write_folder(scratch_dir, run_manifests=manifests,
                        feed_bodies=[(1, 10, 1, T0, 200, "application/json", feed)],
                        project_pages=[(1, 10, 2, 1, 100, T0, 200, json.dumps(page or PAGE))])


def test_a_repeated_key_counts_one_record(spark, scratch_dir):
    folder = folder_with(scratch_dir, [], feed='[{"id": 1, "id": 2, "title": null}, {"id": 3}]')
    assert [tuple(r) for r in audits.feed_field_inventory(spark, folder).collect()] == [("id", 2, 1)]


def test_history_without_a_complete_run_is_empty(spark, scratch_dir):
    folder = folder_with(scratch_dir, [(10, T0, T0, "partial")])
    assert history.backfill_history(spark, folder).count() == 0
    assert history.current_listings_merge(spark, folder).count() == 0


def test_complete_run_without_listings_merges_to_an_empty_table(spark, scratch_dir):
    folder = folder_with(scratch_dir, [(10, T0, T0, "complete")], page={"data": [], "meta": {"total": 0}})
    assert history.current_listings_merge(spark, folder).count() == 0


def test_csv_keeps_texts_that_begin_with_a_backslash(spark, scratch_dir):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())])
    rows = [(1, "\\N"), (2, None), (3, ""), (4, "\\\\N"), (5, "\\"), (6, 'a\\"b')]
    export_csv(spark.createDataFrame(rows, schema), f"{scratch_dir}/csv")
    assert sorted(tuple(r) for r in read_csv(spark, f"{scratch_dir}/csv", schema).collect()) == rows
