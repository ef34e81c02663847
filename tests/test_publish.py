"""Guards, the atomic snapshot store and the guarded publish."""

import json

import pytest
from consultlake.operators import guards
from consultlake.plans.presets import PUBLISHED_COLUMNS
from consultlake.plans.publish import publish
from tests.helpers import T0, write_folder
import datetime


def test_schema_guard():
    assert guards.schema_result(list(PUBLISHED_COLUMNS)) == "schema: ok"
    for cols in (list(PUBLISHED_COLUMNS)[:-1], list(PUBLISHED_COLUMNS) + ["id"],
                 ["Source"] + list(PUBLISHED_COLUMNS)[1:],
                 list(PUBLISHED_COLUMNS)[1:] + ["source"]):
        with pytest.raises(guards.GuardError, match="expected"):
            guards.schema_result(cols)


def test_row_count_guard_bounds():
    assert guards.row_count_result(10) == "rowcount: ok"
    assert guards.row_count_result(50_000) == "rowcount: ok"
    for n in (0, 9, 50_001):
        with pytest.raises(guards.GuardError, match=str(n)):
            guards.row_count_result(n)


def listing_feed(n, status="open"):
    return json.dumps([{"id": i, "title": f"Listing {i}", "status": status,
                        "url": f"https://consult.a.example/{i}"} for i in range(n)])


def page(n):
    return json.dumps({"data": [{"id": i, "attributes": {"name": f"P{i}", "state": "published"},
                                 "links": {"self": f"https://b.engage.example/{i}"}} for i in range(n)]})


def folder_with(scratch, feed_n, page_n, token=True, bad_body=False, published=()):
    homepage = '<div data-thunder="made-up-token-for-test">' if token else "<p>no token</p>"
    feeds = [(1, 1, 1, T0, 200, "application/json", listing_feed(feed_n))]
    if bad_body:
        feeds.append((2, 1, 1, T0, 200, "application/json", "[{"))
    return write_folder(
        scratch,
        feed_bodies=feeds,
        project_pages=[(1, 1, 2, 1, 100, T0, 200, page(page_n))],
        homepages=[(1, 1, 2, T0, 200, homepage)],
        run_manifests=[(1, T0, T0 + datetime.timedelta(minutes=30), "complete")],
        published_listings=list(published))


OLD = [("citizenspace", "Old", None, "open", "", None, "Western Australia", None, None, None)]
