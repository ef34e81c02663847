"""History operators against brute-force versions on rows built here."""

import datetime

import pytest
from pyspark.sql import functions as F
from consultlake.operators import reports
from consultlake.plans import presets
from tests.helpers import bag

D = datetime.datetime
RUNS = [(1, D(2026, 1, 1)), (2, D(2026, 1, 2)), (3, D(2026, 1, 3))]
ROWS = [
    # body_id, position, run_id, portal_id, id, source, name, status, agency
    (10, 0, 1, 5, "a", "citizenspace", "A1", "open", "X"),
    (10, 1, 1, 5, "a", "citizenspace", "A1b", "closed", "X"),
    (20, 0, 2, 5, "a", "citizenspace", "A2", "closed", "Y"),
    (30, 0, 3, 5, "a", "citizenspace", "A3", "closed", "Y"),
    (30, 1, 3, 5, "b", "citizenspace", "B3", "open", "Z"),
    (11, 0, 1, 6, "b", "engagementhq", "B1", "draft", "Z"),
    (31, 0, 3, 6, "b", "engagementhq", "B3e", "open", "Z"),
    (31, 1, 3, 6, None, "engagementhq", "none", "open", "Z"),
]


def standardized(spark):
    df = spark.createDataFrame(ROWS, "body_id long, position int, run_id long, portal_id long, id string, "
                                     "source string, name string, status string, agency string")
    for c in ("description", "tags", "region", "url"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    return df.withColumn("publishdate", F.lit(None).cast("date")).withColumn("expirydate", F.lit(None).cast("date"))


def completed(spark):
    return spark.createDataFrame(RUNS, "run_id long, started_at timestamp")


def brute_per_run(column):
    out = {}
    for r in ROWS:
        if r[4] is None:
            continue
        key = (r[5], r[3], r[4], r[2])
        value = {"status": r[7], "agency": r[8]}[column]
        out[key] = min(out.get(key, value), value)
    return out


def test_multiset_diff_and_duplicates(spark):
    cols = "source string, name string, description string, status string, agency string, tags string, " \
           "region string, url string, publishdate date, expirydate date"
    a = ("s", "n", None, "open", "", None, "r", None, None, None)
    b = ("s", "m", None, "open", "", None, "r", None, None, None)
    new = spark.createDataFrame([a, a, b], cols)
    old = spark.createDataFrame([a, b, b], cols)
    diff = {r.name: (r.new_copies, r.old_copies) for r in reports.multiset_diff(new, old).collect()}
    assert diff == {"n": (2, 1), "m": (1, 2)}
    assert [(r.name, r.copies) for r in reports.duplicates(new).collect()] == [("n", 2)]


def test_rule_changes_that_reassign_projects(spark):
    rows = [(1, 5, "a", ["Taxi"], "published"), (2, 5, "a", ["taxi"], "archived"), (2, 5, "b", ["taxi"], "draft"),
            (1, 5, None, ["HVS"], "published"), (1, 5, None, ["hvs"], "published"), (1, 5, "c", ["dot", "taxi"], "published")]
    projects = spark.createDataFrame([(*r, None, None) for r in rows], "run_id long, portal_id long, id string, "
                                     "tag_list array<string>, state string, url string, parent_id string")
    got = reports.reassigned(projects, presets.PREVIOUS_PROJECT_AGENCY_RULES, presets.PROJECT_AGENCY_RULES)
    default = presets.DEFAULT_AGENCY
    assert bag(got.collect()) == bag([(5, "a", default, "Department of Transport", 2, 2),
                                      (5, None, default, "Main Roads Western Australia", 2, 1)])
