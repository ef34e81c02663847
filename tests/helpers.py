"""Helpers for tests: small landed folders written from rows, and multiset comparison."""

import collections
import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = datetime.timezone.utc
T0 = datetime.datetime(2026, 3, 1, 0, 0, tzinfo=UTC)

SCHEMAS = {
    "portals": pa.schema([("portal_id", pa.int64()), ("family", pa.string()), ("portal", pa.string()),
                          ("feed_url", pa.string()), ("token_scope", pa.string()), ("label", pa.string()),
                          ("added_at", pa.timestamp("us", tz="UTC"))]),
    "homepages": pa.schema([("page_id", pa.int64()), ("run_id", pa.int64()), ("portal_id", pa.int64()),
                            ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                            ("content", pa.string())]),
    "feed_bodies": pa.schema([("body_id", pa.int64()), ("run_id", pa.int64()), ("portal_id", pa.int64()),
                              ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                              ("content_type", pa.string()), ("body", pa.string())]),
    "project_pages": pa.schema([("body_id", pa.int64()), ("run_id", pa.int64()), ("portal_id", pa.int64()),
                                ("page", pa.int32()), ("per_page", pa.int32()),
                                ("fetched_at", pa.timestamp("us", tz="UTC")), ("http_status", pa.int32()),
                                ("body", pa.string())]),
    "run_manifests": pa.schema([("run_id", pa.int64()), ("started_at", pa.timestamp("us", tz="UTC")),
                                ("written_at", pa.timestamp("us", tz="UTC")), ("outcome", pa.string())]),
    "published_listings": pa.schema([("source", pa.string()), ("name", pa.string()), ("description", pa.string()),
                                     ("status", pa.string()), ("agency", pa.string()), ("tags", pa.string()),
                                     ("region", pa.string()), ("url", pa.string()), ("publishdate", pa.date32()),
                                     ("expirydate", pa.date32())]),
}

PORTALS = [
    (1, "citizenspace", "https://consult.a.example", "https://consult.a.example/api/2.3/json_search_results",
     None, "A", T0),
    (2, "engagementhq", "https://b.engage.example", "https://b.engage.example/api/v2/projects",
     "https://b.engage.example/api/v2/projects", "B", T0),
]


def write_table(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    schema = SCHEMAS[name]
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_folder(folder, **tables):
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, PORTALS if name == "portals" else []))
    return folder


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(UTC).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)


def write_parts(folder, name, parts):
    """Write ``name`` as a folder of Parquet files, one per list of rows, in order."""
    schema = SCHEMAS[name]
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    for i, rows in enumerate(parts):
        cols = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)}, schema=schema)
        pq.write_table(table, os.path.join(path, f"part-{i:05d}.parquet"))
        stamp = 1_700_000_000 + i
        os.utime(os.path.join(path, f"part-{i:05d}.parquet"), (stamp, stamp))
