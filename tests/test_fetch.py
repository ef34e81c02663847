"""Executor-side fetching against an injected transport standing in for the network."""

import json
import urllib.request

import pytest

from consultlake.operators.guards import GuardError
from consultlake.sources.fetch import _ScopedRedirects, fetch_responses
from tests.helpers import PORTALS

# Made-up token, for the test only.
TOKEN = "eyJmadeup.for-test"


def fake_transport(calls, token=TOKEN):
    def transport(url, authorization, scope, timeout):
        calls.append((url, authorization))
        if url.endswith("json_search_results"):
            return 200, "application/json", json.dumps([{"id": 1}])
        if url == "https://b.engage.example/":
            return 200, "text/html", f"<script>t='{token}'</script>" if token else "<p></p>"
        if "per_page=2&page=" in url:
            page = int(url.rsplit("=", 1)[1])
            return 200, "application/json", json.dumps({"data": [{"id": page}], "meta": {"total": 5}})
        return 404, None, None
    return transport


def test_fetch_run_pages_and_scoped_header(spark):
    portals = spark.createDataFrame(PORTALS, "portal_id long, family string, portal string, feed_url string, "
                                             "token_scope string, label string, added_at timestamp")
    calls = []
    # The transport runs inside executor tasks; in local mode those share this process's memory
    # only through the returned rows, so assertions use the landed output.
    landed = fetch_responses(portals, 7, fake_transport(calls), per_page=2)
    pages = sorted(r.page for r in landed["project_pages"].collect())
    assert pages == [1, 2, 3]
    assert landed["feed_bodies"].count() == 1
    assert all(r.run_id == 7 for r in landed["homepages"].collect())
    assert "eyJ" not in "".join(str(r) for r in landed["project_pages"].collect())


def test_token_guard_stops_before_project_requests(spark):
    portals = spark.createDataFrame(PORTALS, "portal_id long, family string, portal string, feed_url string, "
                                             "token_scope string, label string, added_at timestamp")
    with pytest.raises(GuardError, match="b.engage.example"):
        fetch_responses(portals, 7, fake_transport([], token=None), per_page=2)


@pytest.mark.parametrize("target, sent", [("https://b.engage.example/api/v2/projects?page=2", True),
                                          ("https://b.engage.example/login", False),
                                          ("https://elsewhere.example/api/v2/projects", False)])
def test_redirects_carry_the_header_only_inside_the_scope(target, sent):
    scope = "https://b.engage.example/api/v2/projects"
    request = urllib.request.Request(scope)
    request.add_unredirected_header("Authorization", "Bearer " + TOKEN)
    new = _ScopedRedirects("Bearer " + TOKEN, scope).redirect_request(request, None, 302, "Found", {}, target)
    assert new.has_header("Authorization") is sent


def test_invalid_registry_stops_before_any_request(spark):
    broken = [(*PORTALS[0][:2], PORTALS[0][2] + "\n", *PORTALS[0][3:])]
    portals = spark.createDataFrame(broken, "portal_id long, family string, portal string, feed_url string, "
                                            "token_scope string, label string, added_at timestamp")
    with pytest.raises(GuardError, match="origin"):
        fetch_responses(portals, 7, fake_transport([]))
