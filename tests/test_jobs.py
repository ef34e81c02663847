"""Jobs over a small landed folder, against rows worked out by hand. All bodies and tokens are made up."""

import datetime
import json

import pytest

from consultlake.jobs import audits, history, records, reports
from tests.helpers import PORTALS, T0, bag, write_folder

FLAT, PROJECT = "citizenspace", "engagementhq"
QUIET = (3, FLAT, "https://consult.c.example", "https://consult.c.example/api", None, "C", T0)
API = "https://b.engage.example/api/v2/projects"


def at(day, minutes):
    return T0 + datetime.timedelta(days=day, minutes=minutes)


def project(id, state, tags):
    return {"id": id, "attributes": {"name": f"Project {id}", "state": state, "project-tag-list": tags},
            "links": {"self": f"https://b.engage.example/{id}"}}


FEED = json.dumps([
    {"id": 1, "title": "One", "status": "open", "url": "https://CONSULT.a.example/one", "enddate": "2026-02-01"},
    {"id": "1", "title": "One again", "status": "open", "url": None, "enddate": "2026-03-01"},
    {"id": 2, "title": "Two", "status": "closed", "url": "https://other.example/?at=consult.a.example"}])
PAGE_1 = json.dumps({"data": [project("7", "published", ["roads"])], "meta": {"total": 3}})
PAGE_2 = json.dumps({"data": [project("7", "archived", ["roads", "Roads ", "roads"]), project("8", "draft", ["roads"])],
                     "meta": {"total": 2}})
MANIFESTS = [(1, at(0, 0), at(0, 30), "complete"), (1, at(0, 0), at(0, 31), "complete"),
             (2, at(1, 0), at(1, 30), "complete"), (3, at(2, 0), at(2, 30), "failed")]


def tables(manifests):
    landed = (1, 1, 1, at(0, 5), 200, "application/json", FEED)
    return dict(
        portals=[*PORTALS, QUIET], run_manifests=manifests,
        feed_bodies=[landed, landed, (2, 2, 1, at(1, 40), 200, "application/json", "[{]")],
        project_pages=[(1, 1, 2, 1, 2, at(0, 6), 200, PAGE_1), (2, 2, 2, 1, 2, at(1, 6), 200, PAGE_2)],
        homepages=[(1, 1, 2, at(0, 1), 200, '<div data-thunder="made-up"></div>'), (2, 2, 2, at(1, 1), 200, "<p>none</p>")])


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(str(tmp_path_factory.mktemp("landed")), **tables(MANIFESTS))


CASES = [
    (audits.repeated_records, None, [("feed", 1, "1", 1, 1, 2)]),
    (audits.foreign_links, None, [(1, 1, 1, 1, None, "missing"),
                                  (1, 2, 1, 1, "https://other.example/?at=consult.a.example", "other_host")]),
    (audits.feed_field_inventory, None, [("id", 3, 1), ("title", 3, 1), ("status", 3, 1), ("url", 2, 1), ("enddate", 2, 1)]),
    (audits.late_bodies, None, [("feed", 2, 2, 10)]),
    (audits.run_completeness, None, [(1, 2, True, 2, 0, 1), (2, 1, True, 2, 1, 1), (3, 1, False, 0, 0, 0)]),
    (audits.page_completeness, None, [(1, 2, 2, 1)]),
    (audits.portal_health, None, [(1, 1, FLAT, 1, 0, 3, None), (1, 2, PROJECT, 1, 0, 1, True),
                                  (2, 1, FLAT, 1, 1, 0, None), (2, 2, PROJECT, 1, 0, 2, False)]),
    (audits.portal_coverage, None, [(1, 3, FLAT, "no_body"), (2, 3, FLAT, "no_body"), (2, 1, FLAT, "invalid")]),
    (audits.check_row_count, None, [(1, 4, False), (2, 1, False)]),
    (audits.guard_report, None, [(1, True, True, 4, False, False), (2, False, False, 1, False, False),
                                 (3, True, True, 0, False, False)]),
    (audits.validate_portals, None, [(1, FLAT, True, None), (2, PROJECT, True, None), (3, FLAT, True, None)]),
    (records.authorize_requests, None, [(1, 2, 1, f"{API}?per_page=2&page=1", "Bearer made-up")]),
    (records.check_tokens, ["run_id", "portal_id"], [(2, 2)]),
    (reports.tag_counts, None, [("roads", 1), ("Roads ", 1)]),
    (history.listing_status_changes, None, [(PROJECT, 2, "7", 2, "closed", 1, "open")]),
    (history.agency_changes, None, []),
    (history.listing_changes_latest, None, [(FLAT, 1, "1", "removed"), (FLAT, 1, "2", "removed"), (PROJECT, 2, "8", "added")]),
    (history.portal_listing_counts, None, [(1, 1, FLAT, 2, 1), (1, 2, PROJECT, 1, 0), (1, 3, FLAT, 0, 0),
                                           (2, 1, FLAT, 0, 0), (2, 2, PROJECT, 0, 1), (2, 3, FLAT, 0, 0)]),
    *((job, ["source", "id", "run_id", "name", "status"],
       [(FLAT, "1", 1, "One", "open"), (FLAT, "2", 1, "Two", "closed"), (PROJECT, "7", 2, "Project 7", "closed"),
        (PROJECT, "8", 2, "Project 8", "draft")]) for job in (history.current_listings, history.current_listings_merge)),
]


@pytest.mark.parametrize("job, columns, expected", CASES, ids=[case[0].__name__ for case in CASES])
def test_rows_of(spark, folder, job, columns, expected):
    found = job(spark, folder)
    assert bag(found.select(*(columns or found.columns)).collect()) == bag(expected)


def test_a_run_within_its_bounds_would_publish(spark, folder):
    report = {r.run_id: r.would_publish for r in audits.guard_report(spark, folder, low=1).collect()}
    assert report == {1: True, 2: False, 3: False}


def test_open_listings_that_expired_before_the_run_began(spark, tmp_path):
    folder = write_folder(str(tmp_path), **tables(MANIFESTS[:1]))
    assert [r["name"] for r in reports.expired_open_listings(spark, folder).collect()] == ["One"]
