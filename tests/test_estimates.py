"""Sketch-based estimates stay within their stated error of exact answers computed in Python."""

import collections
import json
import math
import os

import pyarrow.parquet as pq

from consultlake.functions.json_check import json_problem
from consultlake.jobs import audits


def exact_sizes(folder):
    sizes = collections.defaultdict(list)
    for kind, table in (("feed", "feed_bodies"), ("project", "project_pages")):
        seen = set()
        for r in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
            if r["body_id"] in seen:
                continue
            seen.add(r["body_id"])
            if r["http_status"] == 200 and r["body"] is not None:
                sizes[(kind, r["portal_id"])].append(len(r["body"]))
    return sizes


def quantile(values, q):
    values = sorted(values)
    return values[max(0, math.ceil(q * len(values)) - 1)]


def test_body_size_quantiles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = exact_sizes(folder)
    got = {(r.kind, r.portal_id): r for r in audits.body_size_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, values in exact.items():
        assert got[key].bodies == len(values)
        for q, field in ((0.5, "p50"), (0.95, "p95")):
            assert abs(getattr(got[key], field) - quantile(values, q)) <= 0.01 * quantile(values, q)


def test_distinct_listing_estimate(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ids = collections.defaultdict(set)
    records = collections.Counter()
    for kind, table in (("feed", "feed_bodies"), ("project", "project_pages")):
        seen = set()
        for r in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist():
            if r["body_id"] in seen or r["http_status"] != 200 or json_problem(r["body"], kind):
                continue
            seen.add(r["body_id"])
            value = json.loads(r["body"])
            items = value if kind == "feed" else value["data"]
            for item in items:
                records[r["portal_id"]] += 1
                raw = item.get("id") if isinstance(item, dict) else None
                if raw is not None:
                    ids[r["portal_id"]].add(raw if isinstance(raw, str) else json.dumps(raw))
    got = {r.portal_id: r for r in audits.distinct_listings_estimate(spark, folder).collect()}
    assert set(got) == set(records)
    for portal, n in records.items():
        assert got[portal].records == n
        exact = len(ids[portal])
        assert abs(got[portal].listings - exact) <= 0.05 * exact
