"""Reports on the latest run and on the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.jobs.runs import consolidated_for_run, empty_listings
from consultlake.operators import reports
from consultlake.operators.consolidate import published_rows
from consultlake.operators.runs import latest_complete_run
from consultlake.operators.standardize import project_status, with_tags
from consultlake.sources.collection import Collection


def _latest(spark: SparkSession, folder: str):
    c = Collection(spark, folder)
    return c, latest_complete_run(c.manifests())


def published_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per source of the published table: rows, exact repeats, missing values, open and closed."""
    return reports.published_profile(Collection(spark, folder).published())


def database_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """The operator's report on the published table: rows per source and status, nulls first."""
    return reports.status_report(Collection(spark, folder).published())


def target_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Tuples whose count differs between the new consolidated rows and the published table."""
    c, latest = _latest(spark, folder)
    new = consolidated_for_run(c, None if latest is None else latest[0])
    return reports.multiset_diff(new, c.published())


def duplicate_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the latest complete run publishes more than once."""
    c, latest = _latest(spark, folder)
    return reports.duplicates(consolidated_for_run(c, None if latest is None else latest[0]))


def agency_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's published listings per agency, source and status."""
    c, latest = _latest(spark, folder)
    return reports.agency_summary(consolidated_for_run(c, None if latest is None else latest[0]))


def expired_open_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Open listings of the latest run whose expiry day is before the run's start day (UTC)."""
    c, latest = _latest(spark, folder)
    if latest is None:
        return empty_listings(spark)
    return reports.expired_open(consolidated_for_run(c, latest[0]), latest[1])


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Published project listings of the latest run carrying each tag."""
    c, latest = _latest(spark, folder)
    if latest is None:
        return spark.createDataFrame([], "tag string, listings bigint")
    projects = with_tags(c.for_runs([latest[0]]).project_records())
    projects = projects.withColumn("status", project_status(F.col("tags"), F.col("state")))
    return reports.tag_counts(published_rows(projects))
