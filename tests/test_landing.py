"""Body validation and parsing on made-up bodies, including broken ones."""

import json

from consultlake.functions.json_check import json_problem
from consultlake.jobs import records
from consultlake.sources import landing
from consultlake.sources.collection import Collection
from tests.helpers import T0, write_folder


def test_json_problem_reasons():
    assert json_problem(None, "feed") == "empty"
    assert json_problem(" \n\t", "feed") == "empty"
    assert json_problem('[{"id": 1}', "feed") == "malformed"
    assert json_problem("<html>error</html>", "feed") == "malformed"
    assert json_problem("[] []", "feed") == "malformed"
    assert json_problem("[NaN]", "feed") == "malformed"
    assert json_problem('{"errors": []}', "feed") == "shape"
    assert json_problem('[{"id": 1}, 2]', "feed") == "shape"
    assert json_problem('[{"id": 1}, null]', "feed") == "shape"
    assert json_problem("[]", "feed") is None
    assert json_problem(' [{"id": 1}] ', "feed") is None
    assert json_problem('{"errors": []}', "project") == "shape"
    assert json_problem('{"Data": []}', "project") == "shape"
    assert json_problem('{"data": {}}', "project") == "shape"
    assert json_problem('{"data": []}', "project") is None
    assert json_problem('[{"data": []}]', "project") == "shape"


FEED_OK = json.dumps([
    {"id": 12, "title": "Clinic hours", "overview": "<p>Have your say</p>", "status": "Open",
     "url": "https://consult.a.example/c", "department": None, "startdate": "2024-03-05", "enddate": "",
     "areas": ["x"]},
    {"id": "12", "title": "  padded  ", "status": "closed"},
    {"id": 12, "title": "Clinic hours", "overview": "<p>Have your say</p>", "status": "Open",
     "url": "https://consult.a.example/c", "department": None, "startdate": "2024-03-05", "enddate": "",
     "areas": ["x"]},
])
PAGE_OK = json.dumps({"data": [
    {"id": 7, "type": "projects",
     "attributes": {"name": "Ferry stop", "description": "A new jetty", "state": "published",
                    "published-at": "2024-03-05T10:00:00+08:00", "project-tag-list": ["Transperth", None],
                    "parent-id": 37725},
     "links": {"self": "https://b.engage.example/ferry-stop"}},
    {"id": "8", "attributes": {"name": "No tags", "Published-At": "2024-01-01"}, "links": {"self": None}},
], "meta": {"total": 2}})


def landed(folder):
    feed_rows = [
        (1, 1, 1, T0, 200, "application/json", FEED_OK),
        (1, 1, 1, T0, 200, "application/json", FEED_OK),  # a retry: the same body again
        (2, 1, 1, T0, 200, "application/json", '[{"id": 1}'),
        (3, 1, 1, T0, 504, "application/json", None),
        (4, 1, 1, T0, 200, "text/html", "   "),
        (5, 1, 1, T0, 200, "application/json", '{"errors": [{"status": 500}]}'),
        (6, 1, 1, T0, 200, "application/json", "[]"),
    ]
    page_rows = [
        (1, 1, 2, 1, 10, T0, 200, PAGE_OK),
        (2, 1, 2, 2, 10, T0, 200, '{"data": []}'),
        (3, 1, 2, 3, 10, T0, 429, '{"data": []}'),
        (4, 1, 2, 4, 10, T0, 200, '{"data": [{"id": 1}'),
    ]
    return write_folder(folder, feed_bodies=feed_rows, project_pages=page_rows)


def test_flat_records_from_made_up_bodies(spark, scratch_dir):
    folder = landed(scratch_dir)
    rows = sorted(records.land_flat_records(spark, folder).collect(), key=lambda r: (r.body_id, r.position))
    assert [(r.body_id, r.position, r.id) for r in rows] == [(1, 0, "12"), (1, 1, "12"), (1, 2, "12")]
    assert rows[0].department is None and rows[0].enddate == "" and rows[0].status == "Open"
    assert rows[1].title == "  padded  " and rows[1].url is None


def test_project_records_from_made_up_bodies(spark, scratch_dir):
    folder = landed(scratch_dir)
    rows = sorted(records.land_project_records(spark, folder).collect(), key=lambda r: r.position)
    assert [(r.id, r.parent_id, r.tag_list) for r in rows] == [("7", "37725", ["Transperth", None]),
                                                               ("8", None, None)]
    assert rows[0].portal == "https://b.engage.example"
    assert rows[1].published_at is None, "key names match case-sensitively"


def test_quarantine_reasons(spark, scratch_dir):
    folder = landed(scratch_dir)
    got = {(r.kind, r.body_id): r.reason for r in records.quarantine_bodies(spark, folder).collect()}
    assert got == {("feed", 2): "malformed", ("feed", 3): "http_status", ("feed", 4): "empty",
                   ("feed", 5): "shape", ("project", 3): "http_status", ("project", 4): "malformed"}


def test_copies_removed_without_moving_bodies(spark, scratch_dir):
    folder = landed(scratch_dir)
    bodies = Collection(spark, folder).feed_bodies()
    assert bodies.count() == 6
    plan = bodies._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_bodies_are_checked_in_small_batches(spark):
    bodies = spark.createDataFrame([(200, "[{}]"), (200, "{}"), (200, None)], "http_status int, body string")
    checked = landing.check_bodies(bodies, landing.FEED)
    # An Arrow batch would hold thousands of bodies at once.
    assert "ArrowEvalPython" not in checked._jdf.queryExecution().executedPlan().toString()
    assert [r.problem for r in checked.collect()] == [None, "shape", "empty"]
