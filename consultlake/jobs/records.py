"""Jobs that land, check and standardise raw records, and extract homepage tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.functions.dates import lenient_date
from consultlake.functions.text import join_tags as joined
from consultlake.operators import standardize as std
from consultlake.operators.guards import missing_tokens
from consultlake.session import new_work_dir
from consultlake.sources.all_fields import by_field
from consultlake.sources.all_fields import land_all_fields as all_fields
from consultlake.sources.collection import Collection
from consultlake.sources.requests import authorized_requests


def land_flat_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per element of every valid flat-feed body, fields as landed text."""
    return Collection(spark, folder).flat_records()


def land_all_fields(spark: SparkSession, folder: str) -> DataFrame:
    """All fields of all flat feeds, landed in one table of typed columns, as a row per record and field."""
    return by_field(all_fields(Collection(spark, folder).checked_feeds(), new_work_dir(spark, "all-fields")))


def land_project_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per project of every valid project envelope, with the nine raw columns."""
    return Collection(spark, folder).project_records()


def quarantine_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid feed or project body with the first reason it fails."""
    return Collection(spark, folder).quarantine()


def extract_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The access token of each landed homepage, null when none is usable."""
    return Collection(spark, folder).tokens()


def check_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Project portals of each run without a usable token (an empty result passes)."""
    c = Collection(spark, folder)
    return missing_tokens(c.project_pages(), c.homepages(), c.tokens(), c.portals())


def authorize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run project page requests, with a bearer header only inside the credential scope."""
    c = Collection(spark, folder)
    return authorized_requests(c.project_pages(), c.tokens(), c.portals())


def flat_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw flat-feed status with its normalised form."""
    raw = Collection(spark, folder).flat_records().select(F.col("status").alias("raw_status")).distinct()
    return raw.select("raw_status", std.flat_status(F.col("raw_status")).alias("status"))


def flat_agency(spark: SparkSession, folder: str) -> DataFrame:
    """The agency of every flat-feed record, from its link or department."""
    r = Collection(spark, folder).flat_records()
    return r.select("body_id", "position", std.flat_agency(F.col("url"), F.col("department")).alias("agency"))


def join_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's tag list joined with commas, null elements skipped."""
    r = Collection(spark, folder).project_records()
    return r.select("body_id", "position", joined(F.col("tag_list")).alias("tags"))


def project_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's status from its joined tags and state."""
    r = std.with_tags(Collection(spark, folder).project_records())
    return r.select("body_id", "position", std.project_status(F.col("tags"), F.col("state")).alias("status"))


def project_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's agency by the ordered link, parent-id and tag rules."""
    r = std.with_tags(Collection(spark, folder).project_records())
    return r.select("body_id", "position",
                    std.project_agency(F.col("url"), F.col("parent_id"), F.col("tags")).alias("agency"))


def project_agency_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The number of the agency rule that decided each project, with its agency."""
    r = std.with_tags(Collection(spark, folder).project_records())
    return r.select(
        "body_id", "position",
        std.project_agency_rule(F.col("url"), F.col("parent_id"), F.col("tags")).alias("rule"),
        std.project_agency(F.col("url"), F.col("parent_id"), F.col("tags")).alias("agency"))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw date text of both families with its lenient date."""
    c = Collection(spark, folder)
    flat = c.flat_records()
    raw = (flat.select(F.col("startdate").alias("raw"))
           .unionByName(flat.select(F.col("enddate").alias("raw")))
           .unionByName(c.project_records().select(F.col("published_at").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", lenient_date(F.col("raw")).alias("date"))


def standardize_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Every flat-feed record in the common listing schema."""
    return Collection(spark, folder).standardized_flat().select(*std.STANDARD_COLUMNS)


def standardize_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Every project record in the common listing schema."""
    return Collection(spark, folder).standardized_projects().select(*std.STANDARD_COLUMNS)
