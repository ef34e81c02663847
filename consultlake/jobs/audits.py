"""Audit and guard-report jobs over a collection folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consultlake.jobs.runs import consolidate_listings
from consultlake.operators import audits
from consultlake.operators.guards import missing_tokens, row_count_within, schema_result
from consultlake.operators.runs import completed_runs
from consultlake.operators.runs import manifest_runs as reduce_manifests
from consultlake.plans.presets import MAX_ROWS, MIN_ROWS, PROJECT_FAMILY
from consultlake.sources import landing
from consultlake.sources.collection import Collection


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Listing ids carried more than once by one landed body."""
    c = Collection(spark, folder)
    return audits.repeated_records(c.flat_records(), c.project_records())


def foreign_links(spark: SparkSession, folder: str) -> DataFrame:
    """Flat records whose link is missing or leaves their portal's host."""
    c = Collection(spark, folder)
    return audits.foreign_links(c.flat_records(), c.portals())


def distinct_listings_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per portal, records and an estimate of distinct listing ids over the whole history."""
    c = Collection(spark, folder)
    return audits.distinct_listings_estimate(c.flat_records(), c.project_records())


def body_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 95th percentile of response length per kind and portal."""
    c = Collection(spark, folder)
    return audits.body_size_quantiles(c.feed_bodies(), c.project_pages())


def feed_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The merged flat-feed schema: each field with record and portal counts."""
    return audits.feed_field_inventory(landing.flat_record_fields(Collection(spark, folder).checked_feeds()))


def validate_portals(spark: SparkSession, folder: str) -> DataFrame:
    """The first failed registry check of each portal."""
    return audits.validate_portals(Collection(spark, folder).portals())


def manifest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run with a manifest: start, first and last write, copies and outcome."""
    return reduce_manifests(Collection(spark, folder).manifests())


def late_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies landed after their run's manifest was written."""
    c = Collection(spark, folder)
    return audits.late_bodies(c.feed_bodies(), c.project_pages(), c.manifests())


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: manifest copies, completeness, landed and invalid bodies, homepages."""
    c = Collection(spark, folder)
    return audits.run_completeness(c.homepages(), _body_counts(c), c.manifests())


def page_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Project listings landed with fewer valid pages than their stated total needs."""
    return audits.page_completeness(landing.page_totals(Collection(spark, folder).checked_pages()))


def _body_counts(c: Collection) -> DataFrame:
    return audits.body_counts(c.checked_feeds(), c.checked_pages())


def portal_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and portal: bodies, invalid bodies, parsed records and token presence."""
    c = Collection(spark, folder)
    t = c.tokens().groupBy("run_id", "portal_id").agg(F.max(F.col("token").isNotNull()).alias("_tok"))
    out = (_body_counts(c).join(t, ["run_id", "portal_id"], "full")
           .join(c.portals().select("portal_id", "family"), "portal_id", "left"))
    return out.select(
        "run_id", "portal_id", "family",
        F.coalesce("bodies", F.lit(0)).cast("bigint").alias("bodies"),
        F.coalesce("invalid_bodies", F.lit(0)).cast("bigint").alias("invalid_bodies"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.when(F.col("family") == PROJECT_FAMILY, F.coalesce("_tok", F.lit(False))).alias("has_token"))


def check_row_count(spark: SparkSession, folder: str, low: int = MIN_ROWS, high: int = MAX_ROWS) -> DataFrame:
    """Consolidated rows of every completed run and whether they lie within the bounds."""
    c = Collection(spark, folder)
    runs = completed_runs(c.manifests()).select("run_id")
    counts = _body_counts(c.for_runs(runs)).groupBy("run_id").agg(F.sum("published").alias("rows"))
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    return runs.join(counts, "run_id", "left").select(
        "run_id", rows.alias("rows"), rows.between(low, high).alias("within"))


def guard_table(c: Collection, runs: DataFrame, low: int = MIN_ROWS, high: int = MAX_ROWS) -> DataFrame:
    """Every guard for the runs in ``runs`` (``run_id``, ``_complete``), evaluated in one pass.

    ``c`` should already be restricted to those runs, so body scans skip every other run.
    """
    no_token = missing_tokens(c.project_pages(), c.homepages(), c.tokens(), c.portals()).select(
        "run_id").distinct().withColumn("_no_token", F.lit(True))
    counts = _body_counts(c).groupBy("run_id").agg(F.sum("invalid_bodies").alias("_bad"), F.sum("published").alias("rows"))
    out = runs.join(no_token, "run_id", "left").join(counts, "run_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("bigint")
    tokens_ok = F.col("_no_token").isNull()
    bodies_ok = F.coalesce("_bad", F.lit(0)) == 0
    within = rows.between(low, high)
    return out.select(
        "run_id", tokens_ok.alias("tokens_ok"), bodies_ok.alias("bodies_ok"), rows.alias("rows"),
        within.alias("within"), (F.col("_complete") & tokens_ok & bodies_ok & within).alias("would_publish"))


def guard_report(spark: SparkSession, folder: str, low: int = MIN_ROWS, high: int = MAX_ROWS) -> DataFrame:
    """Every guard dry-run for every run with a manifest, and whether it would publish."""
    c = Collection(spark, folder)
    runs = reduce_manifests(c.manifests()).select("run_id", (F.col("outcome") == "complete").alias("_complete"))
    return guard_table(c.for_runs(runs), runs, low, high)


def portal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completed runs and portals that contributed no consolidated row, with the reason."""
    c = Collection(spark, folder)
    runs = completed_runs(c.manifests()).select("run_id")
    c = c.for_runs(runs)
    portals = c.portals().select("portal_id", "family")
    grid = audits.run_portal_grid(runs.select("run_id"), portals)
    out = (grid.join(_body_counts(c), ["run_id", "portal_id"], "left")
           .where(F.coalesce("published", F.lit(0)) == 0))
    reason = (F.when(F.col("bodies").isNull(), F.lit("no_body"))
              .when(F.col("invalid_bodies") >= F.col("bodies"), F.lit("invalid"))
              .otherwise(F.lit("no_rows")))
    return out.select("run_id", "portal_id", "family", reason.alias("reason"))


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema guard on the latest consolidated rows and the published table."""
    c = Collection(spark, folder)
    checked = [("consolidated", consolidate_listings(spark, folder).columns),
               ("published_listings", c.published().columns)]
    return spark.createDataFrame([(name, schema_result(cols)) for name, cols in checked],
                                 "table_name string, result string")

