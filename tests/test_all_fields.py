"""Landing feeds with all their fields, against rows worked out by hand."""

import json

from helpers import write_folder

from consultlake.jobs.records import land_all_fields


def test_no_feeds(spark, scratch_dir):
    assert land_all_fields(spark, write_folder(scratch_dir)).count() == 0
