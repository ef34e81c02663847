"""Validating and parsing landed response bodies into raw record tables.

Flat-feed bodies are JSON arrays of consultation records; project bodies are envelopes whose
``data`` array holds projects. Each body is checked once (:func:`check_bodies`); valid bodies are
parsed in the JVM with an explicit schema and exploded to one row per element, keeping the element's
0-based position. Invalid bodies never add records; :func:`quarantine` lists them with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consultlake.functions.json_check import FEED, PROJECT, body_problem

FLAT_FIELDS = ("id", "title", "overview", "status", "url", "department", "startdate", "enddate")

# Every field is read as text: JSON numbers become their decimal text, objects their JSON text.
FLAT_FEED_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in FLAT_FIELDS]))

PROJECT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("attributes", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("published-at", T.StringType()),
        T.StructField("project-tag-list", T.ArrayType(T.StringType())),
        T.StructField("parent-id", T.StringType()),
    ])),
    T.StructField("links", T.StructType([T.StructField("self", T.StringType())])),
])

# Elements stay JSON text and are parsed one by one, so an element of another kind can't void its page.
PROJECT_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("meta", T.StructType([T.StructField("total", T.StringType())])),
])

# Each top-level field of each flat record, values as JSON text (null for JSON null).
FLAT_FIELD_MAP_SCHEMA = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

BODY_KEYS = ("body_id", "run_id", "portal_id")


def check_bodies(bodies: DataFrame, kind: str) -> DataFrame:
    """Add ``problem``: the first failed check of each body, null when it is valid."""
    return bodies.withColumn("problem", body_problem(F.col("http_status"), F.col("body"), kind))


def valid(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("problem").isNull())


def land_flat_records(checked_feeds: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per element of every valid flat-feed array, fields as landed text.

    ``extra`` names body columns (such as ``fetched_at``) to carry onto every record.
    """
    exploded = valid(checked_feeds).select(
        *BODY_KEYS, *extra, F.posexplode(F.from_json("body", FLAT_FEED_SCHEMA)).alias("position", "r"))
    return exploded.select(
        "body_id", F.col("position").cast("int").alias("position"), "run_id", "portal_id",
        *[F.col("r")[f].alias(f) for f in FLAT_FIELDS], *extra)


def land_project_records(checked_pages: DataFrame, portals: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per element of every valid envelope's ``data`` array, with the nine raw columns.

    An element that isn't an object gives a row of nulls.

    ``portal`` is looked up in the portal registry, a small dimension table that Spark broadcasts.
    """
    exploded = valid(checked_pages).select(
        *BODY_KEYS, *extra,
        F.posexplode(F.from_json("body", PROJECT_ENVELOPE_SCHEMA)["data"]).alias("position", "element")
    ).withColumn("p", F.from_json("element", PROJECT_SCHEMA))
    attrs = F.col("p.attributes")
    records = exploded.select(
        "body_id", F.col("position").cast("int").alias("position"), "run_id", "portal_id",
        F.col("p.id").alias("id"),
        attrs["name"].alias("name"),
        attrs["description"].alias("description"),
        attrs["state"].alias("state"),
        F.col("p.links.self").alias("url"),
        attrs["published-at"].alias("published_at"),
        attrs["project-tag-list"].alias("tag_list"),
        attrs["parent-id"].alias("parent_id"),
        *extra,
    )
    return records.join(portals.select("portal_id", "portal"), "portal_id", "left").select(
        "body_id", "position", "run_id", "portal_id", "id", "name", "description", "state", "url",
        "published_at", "tag_list", "parent_id", "portal", *extra)


def page_totals(checked_pages: DataFrame) -> DataFrame:
    """``meta.total`` of every valid project page, as a number."""
    return valid(checked_pages).select(
        *BODY_KEYS, "page", "per_page",
        F.from_json("body", PROJECT_ENVELOPE_SCHEMA)["meta"]["total"].try_cast("double").alias("total"))


def flat_record_fields(checked_feeds: DataFrame) -> DataFrame:
    """One row per (record, top-level field) whose value is present and not JSON null."""
    records = valid(checked_feeds).select(
        "body_id", "portal_id",
        F.posexplode(F.from_json("body", FLAT_FIELD_MAP_SCHEMA)).alias("position", "fields"))
    present = F.map_filter("fields", lambda _, value: value.isNotNull())
    return records.select("body_id", "position", "portal_id",
                          F.explode(F.array_distinct(F.map_keys(present))).alias("field"))


def quarantine(checked_feeds: DataFrame, checked_pages: DataFrame) -> DataFrame:
    """Every invalid body of either kind with the first reason it fails."""
    def bad(checked: DataFrame, kind: str) -> DataFrame:
        return checked.where(F.col("problem").isNotNull()).select(
            F.lit(kind).alias("kind"), "body_id", "run_id", "portal_id", "http_status",
            F.col("problem").alias("reason"))
    return bad(checked_feeds, FEED).unionByName(bad(checked_pages, PROJECT))


__all__ = [
    "FEED", "PROJECT", "FLAT_FIELDS", "check_bodies", "valid", "land_flat_records",
    "land_project_records", "page_totals", "flat_record_fields", "quarantine",
]
