"""Status, agency, tag, date and token rules on small rows built here."""

import datetime

from pyspark.sql import functions as F

from consultlake.functions.dates import lenient_date
from consultlake.functions.text import join_tags, url_host
from consultlake.operators import standardize as std
from consultlake.sources.homepages import token_of

HEALTH = "Department of Health"
DWER = "Department of Water and Environmental Regulation"
DMIRS = "Department of Energy, Mines, Industry Regulation and Safety"
GOV = "Government of Western Australia"

FLAT_CASES = [
    ("https://consultation.health.wa.gov.au/c", "Policy", "open", "open", HEALTH),
    ("https://consult.dwer.wa.gov.au/c", None, "closed", "closed", DWER),
    ("https://CONSULTATION.DMIRS.WA.GOV.AU/c", None, "OPEN", "open", DMIRS),
    ("https://example.org/c", "Parks Office", "Closed", "closed", "Parks Office"),
    ("https://example.org/c", None, "open", "open", GOV),
    ("https://example.org/c", "", "open", "open", ""),
    (None, "Parks Office", "closed", "closed", "Parks Office"),
    ("https://example.org/?from=consult.dwer.wa.gov.au", "Policy", "open", "open", DWER),
    ("https://consult.dwer.wa.gov.au/c", None, "forthcoming", "forthcoming", DWER),
    ("https://consult.dwer.wa.gov.au/c", None, None, "unknown", DWER),
    ("https://consult.dwer.wa.gov.au/c", None, "", "", DWER),
    ("https://example.org/c", None, "open ", "open ", GOV),
]


def test_flat_status_and_agency(spark):
    df = spark.createDataFrame([c[:3] for c in FLAT_CASES], "url string, department string, status string")
    got = df.select(std.flat_status(F.col("status")).alias("s"),
                    std.flat_agency(F.col("url"), F.col("department")).alias("a")).collect()
    assert [(r.s, r.a) for r in got] == [(c[3], c[4]) for c in FLAT_CASES]


DPIRD = "Department of Primary Industries and Regional Development"
DPLH = "Department of Planning, Lands and Heritage"
DOT = "Department of Transport"
MRWA = "Main Roads Western Australia"
T = "https://www.mysaytransport.wa.gov.au/p/1"
H = "https://haveyoursaywa.engagementhq.com/p/1"
Y = "https://yoursay.dpird.wa.gov.au/p/1"
A = "https://engageagric.engagementhq.com/p/1"

PROJECT_CASES = [
    (Y, "published", ["taxi"], None, "open", DPIRD),
    (A, "archived", [], None, "closed", DPIRD),
    (H, "PUBLISHED", None, "38135", "open", DPLH),
    (T, "published", [], "38135", "open", DOT),
    (T, "published", ["DoT"], None, "open", DOT),
    (T, "Archived", ["dtmi"], None, "closed", DOT),
    (T, "published", ["Taxi"], None, "open", DOT),
    (T, "archived", ["charter"], None, "closed", DOT),
    (T, "published", ["On-demand"], None, "open", DOT),
    (T, "published", ["passenger transport"], None, "open", DOT),
    (T, "archived", [], "37726", "closed", MRWA),
    (T, "published", ["MRWA"], None, "open", MRWA),
    (T, "published", ["Main Roads"], None, "open", MRWA),
    (T, "archived", ["HVS"], None, "closed", MRWA),
    (T, "published", ["heavy vehicles"], None, "open", MRWA),
    (T, "published", [], "38267", "open", "METRONET"),
    (T, "archived", ["pta", "METRONET"], None, "closed", "METRONET"),
    (T, "published", [], "37724", "open", "Westport"),
    (T, "published", ["westport"], None, "open", "Westport"),
    (T, "archived", [], "37725", "closed", "Transperth"),
    (T, "published", ["Transperth"], None, "open", "Transperth"),
    (T, "published", ["PTA"], None, "open", "Public Transport Authority"),
    (T, "published", ["cycling"], "381350", "open", GOV),
    (T, "published", ["anecdote"], "37726", "open", DOT),
    (T, "published", ["adaptation"], None, "open", "Public Transport Authority"),
    (T, "published", ["main", "roads"], None, "open", GOV),
    (T, "published", ["Closed", "metronet"], None, "closed", "METRONET"),
    (T, "draft", ["disclosed"], None, "closed", GOV),
    (T, "published", ["road closure"], None, "open", GOV),
    (T, "Open", ["a", None, "b"], None, "open", GOV),
    (T, "Draft", [], None, "draft", GOV),
    (T, None, None, None, "unknown", GOV),
    (T, "published ", [], None, "published ", GOV),
]


def test_project_status_and_agency(spark):
    df = spark.createDataFrame([c[:4] for c in PROJECT_CASES],
                               "url string, state string, tag_list array<string>, parent_id string")
    df = std.with_tags(df)
    got = df.select(
        std.project_status(F.col("tags"), F.col("state")).alias("s"),
        std.project_agency(F.col("url"), F.col("parent_id"), F.col("tags")).alias("a"),
        std.project_agency_rule(F.col("url"), F.col("parent_id"), F.col("tags")).alias("r")).collect()
    assert [(r.s, r.a) for r in got] == [(c[4], c[5]) for c in PROJECT_CASES]
    rule_agency = {1: DPIRD, 2: DPLH, 3: DOT, 4: MRWA, 5: "METRONET", 6: "Westport", 7: "Transperth",
                   8: "Public Transport Authority", 9: GOV}
    assert all(rule_agency[r.r] == r.a for r in got)


def test_join_tags(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,), ([None],), (["x,y", " z "],)],
                               "tag_list array<string>")
    assert [r.t for r in df.select(join_tags(F.col("tag_list")).alias("t")).collect()] == \
        ["a,b", "", "", "", "x,y, z "]


DATE_CASES = [
    ("2024-03-05", datetime.date(2024, 3, 5)), ("2024-02-29", datetime.date(2024, 2, 29)),
    ("2024-02-30", None), ("", None), (None, None), ("TBA", None),
    ("2024-03-05T10:00:00Z", datetime.date(2024, 3, 5)),
    ("2024-03-05T01:30:00+08:00", datetime.date(2024, 3, 5)),
    ("2024-03-05T23:30:00-05:00", datetime.date(2024, 3, 5)),
    ("2024/03/05", datetime.date(2024, 3, 5)), ("2024-3-5", datetime.date(2024, 3, 5)),
    ("2024-03", None), ("05/03/2024", None), ("  2024-03-05 10:00", datetime.date(2024, 3, 5)),
    ("2024-03-051", None), ("2023-13-01", None),
]


def test_lenient_dates(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "raw string")
    assert [r.d for r in df.select(lenient_date(F.col("raw")).alias("d")).collect()] == [c[1] for c in DATE_CASES]


# Made-up token values, for the test only.
TOKEN_CASES = [
    ("<script>t='eyJa.b-c_d';u='eyJz'</script>", "eyJa.b-c_d"),
    ('<div data-thunder="opaque-1">', "opaque-1"),
    ('<div data-thunder="opaque-1">eyJlater</div>', "eyJlater"),
    ('<div data-thunder="opaque-2">eyJ</div>', "opaque-2"),
    ('<a data-thunder=""><b data-thunder="second">', None),
    ("<div data-thunder='single'>EYJupper</div>", None),
    ("<p>nothing here</p>", None),
    (None, None),
]


def test_tokens(spark):
    df = spark.createDataFrame([(200, c[0]) for c in TOKEN_CASES] + [(500, "eyJabc")],
                               "http_status int, content string")
    got = [r.t for r in df.select(token_of(F.col("http_status"), F.col("content")).alias("t")).collect()]
    assert got == [c[1] for c in TOKEN_CASES] + [None]


def test_url_host(spark):
    df = spark.createDataFrame([("https://A.example:8080/x",), ("https://a.example?x=1",), ("no-scheme",), (None,)],
                               "url string")
    assert [r.h for r in df.select(url_host(F.col("url")).alias("h")).collect()] == ["A.example", "a.example", None, None]
