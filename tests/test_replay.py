"""Replaying recorded answers, and where redirects take credentials. All hosts and answers are made up."""

import json

import pytest

from consultlake.operators.guards import GuardError
from consultlake.jobs.replays import collect_recorded
from consultlake.sources.collection import Collection
from consultlake.sources.replay import replay, scope_exits
from tests.helpers import PORTALS, write_folder

SCOPE = "https://b.engage.example/api/"
WITH, WITHOUT = [("Accept", "x"), ("AUTHORIZATION", None)], [(None, "x")]
RECORDED = [
    # response_id, run_id, url, request_headers, http_status, redirect_to, body
    (1, 1, SCOPE + "a", WITH, 302, SCOPE + "b", None),
    (2, 1, SCOPE + "b", WITH, 200, None, "with"),
    (3, 1, SCOPE + "b", None, 200, None, "without"),
    (9, 1, SCOPE + "b", WITH, 503, None, "recorded again in an outage"),
    (4, 1, SCOPE + "out", WITH, 301, "https://elsewhere.example/x", None),
    (5, 1, "https://elsewhere.example/x", WITH, 200, None, "leaked"),
    (6, 1, "https://elsewhere.example/x", WITHOUT, 200, None, "public"),
    (7, 1, SCOPE + "circle", WITH, 307, SCOPE + "back", None),
    (8, 1, SCOPE + "back", WITH, 307, SCOPE + "circle", None),
    (10, 2, SCOPE + "a", WITH, 404, None, "another run"),
]
SCHEMA = ("response_id long, run_id long, url string, request_headers array<struct<name: string, value: string>>, "
          "http_status int, redirect_to string, body string")


@pytest.fixture()
def recordings(spark, scratch_dir):
    """The recordings as a table in which each row is stored twice."""
    spark.createDataFrame(RECORDED * 2, SCHEMA).write.parquet(scratch_dir + "/recorded")
    return spark.read.parquet(scratch_dir + "/recorded")


def test_chains_follow_redirects_and_rebind_the_credential(spark, recordings):
    asked = [(1, SCOPE + "a", SCOPE), (1, SCOPE + "b", None), (1, SCOPE + "out", SCOPE), (1, SCOPE + "circle", SCOPE),
             (1, SCOPE + "never", SCOPE), (2, SCOPE + "a", SCOPE)]
    got = {(r.run_id, r.url): tuple(r)[3:] for r in replay(
        spark.createDataFrame(asked, "run_id long, url string, scope string"), recordings).collect()}
    assert got == {
        (1, SCOPE + "a"): (SCOPE + "b", 1, True, 200, "with"),
        (1, SCOPE + "b"): (SCOPE + "b", 0, False, 200, "without"),
        (1, SCOPE + "out"): ("https://elsewhere.example/x", 1, False, 200, "public"),
        (1, SCOPE + "circle"): (SCOPE + "circle", 2, True, None, None),
        (1, SCOPE + "never"): (SCOPE + "never", 0, True, None, None),
        (2, SCOPE + "a"): (SCOPE + "a", 0, True, 404, "another run"),
    }


def test_exits_from_a_scope(spark, recordings):
    portals = spark.createDataFrame([(2, SCOPE), (3, SCOPE + "a"), (4, None)], "portal_id long, token_scope string")
    assert sorted(map(tuple, scope_exits(recordings, portals).collect())) == [
        (1, 2, SCOPE + "out", "https://elsewhere.example/x", 1, True), (1, 3, SCOPE + "a", SCOPE + "b", 1, True)]


def test_collecting_stops_at_a_portal_without_a_token(spark, scratch_dir):
    folder = write_folder(scratch_dir + "/landed")
    flat, project = PORTALS[0], PORTALS[1]
    answers = [(1, 7, flat[3], None, 200, None, json.dumps([{"id": 1, "status": "open"}])),
               (2, 7, project[2] + "/", None, 200, None, "<div data-thunder='none'>"),
               (3, 8, flat[3], None, 200, None, "[]"),
               (4, 8, project[2] + "/", None, 200, None, '<div data-thunder="made-up-token-for-test">'),
               (5, 8, project[3] + "?per_page=10000", WITH, 200, None, '{"data": [{"id": 5}]}')]
    spark.createDataFrame(answers, SCHEMA).write.parquet(f"{folder}/recorded_responses.parquet")
    with pytest.raises(GuardError, match="b.engage.example"):
        collect_recorded(Collection(spark, folder), 7)
    run = collect_recorded(Collection(spark, folder), 8)
    assert run.quarantine().count() == 0
    assert [(r.id, r.portal_id) for r in run.standardized().collect()] == [("5", 2)]
